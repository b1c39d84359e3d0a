SELECT nullif(COLUMNS(['run_id', 'source', 'dataset', 'url', 'extracted_at_utc', 'status', 'http_status']), ''),
    CASE WHEN try_cast(row_count AS DOUBLE) % 1 = 0 THEN try_cast(row_count AS BIGINT) END AS row_count,
    CASE WHEN try_cast(bytes AS DOUBLE) % 1 = 0 THEN try_cast(bytes AS BIGINT) END AS bytes,
    nullif(COLUMNS(['sha256', 'local_path', 'message']), '')
FROM ingestion_log
WHERE run_id IN (SELECT run_id FROM latest_run)
