SELECT count(*) AS requests,
    count(*) FILTER (status IS DISTINCT FROM 'ok') AS errors,
    round_even(errors / greatest(requests, 1) * 1e4, 0) / 1e4 AS error_rate,
    quantile_cont(latency_ms, 0.5) FILTER (status = 'ok') AS latency_p50_ms,
    quantile_cont(latency_ms, 0.95) FILTER (status = 'ok') AS latency_p95_ms,
    quantile_cont(latency_ms, 0.99) FILTER (status = 'ok') AS latency_p99_ms,
    max(latency_ms) FILTER (status = 'ok') AS latency_max_ms,
    min(logged_at) AS first_request,
    max(logged_at) AS last_request,
    count(*) FILTER (status = 'ok' AND predicted_severity = 'Fatal') AS predicted_fatal,
    count(*) FILTER (status = 'ok' AND predicted_severity = 'Serious') AS predicted_serious,
    count(*) FILTER (status = 'ok' AND predicted_severity = 'Slight') AS predicted_slight
FROM prediction_log_records
