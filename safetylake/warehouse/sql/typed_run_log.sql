SELECT line_no, nullif(COLUMNS(['run_id', 'step', 'status', 'started_at_utc', 'finished_at_utc']), ''),
    CASE WHEN isfinite(try_cast(duration_s AS DOUBLE)) THEN try_cast(duration_s AS DOUBLE) END AS duration_s,
    CASE WHEN try_cast(rows_in AS DOUBLE) % 1 = 0 THEN try_cast(rows_in AS BIGINT) END AS rows_in,
    CASE WHEN try_cast(rows_out AS DOUBLE) % 1 = 0 THEN try_cast(rows_out AS BIGINT) END AS rows_out,
    nullif(message, '') AS message
FROM run_log
