SELECT * FROM typed_run_log WHERE coalesce(run_id, '') IN (SELECT run_id FROM latest_run)
