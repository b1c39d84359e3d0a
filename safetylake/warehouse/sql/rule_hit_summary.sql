SELECT rule_id, table_name, action, count(*) AS hits, description
FROM rejected_records
GROUP BY ALL
