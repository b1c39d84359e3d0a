SELECT run_id, table_name, rule_id, action, description, count(*) AS records
FROM reject_history
JOIN latest_run USING (run_id)
GROUP BY ALL
