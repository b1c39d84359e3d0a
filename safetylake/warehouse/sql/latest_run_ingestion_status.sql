SELECT run_id, source, status, count(*) AS requests
FROM ingestion_log
JOIN latest_run USING (run_id)
GROUP BY ALL
