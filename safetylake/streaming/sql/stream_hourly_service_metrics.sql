SELECT date_trunc('hour', logged_at) AS hour_start, coalesce(model_version, 'none') AS model_version,
    count(*) AS requests,
    count(*) FILTER (status IS DISTINCT FROM 'ok') AS errors,
    errors / requests AS error_rate,
    avg(latency_ms) FILTER (status = 'ok') AS mean_latency_ms,
    max(latency_ms) FILTER (status = 'ok') AS max_latency_ms,
    count(*) FILTER (status = 'ok' AND predicted_severity = 'Fatal') AS predicted_fatal,
    count(*) FILTER (status = 'ok' AND predicted_severity = 'Serious') AS predicted_serious,
    count(*) FILTER (status = 'ok' AND predicted_severity = 'Slight') AS predicted_slight
FROM prediction_log_records
WHERE logged_at IS NOT NULL
GROUP BY 1, 2
