SELECT run_id FROM run_log ORDER BY started_at_utc DESC, line_no DESC LIMIT 1
