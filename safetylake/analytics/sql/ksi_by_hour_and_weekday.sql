WITH levels AS (
    SELECT 'hour' AS axis, hour::VARCHAR AS level, hour AS position, severity FROM collision_features
    UNION ALL
    SELECT 'weekday', weekday, isodow(collision_datetime)::INTEGER, severity FROM collision_features
)
SELECT axis, level, position, count(*) AS accidents, count(*) FILTER (severity <= 2) AS ksi,
    round_even(100 * ksi / accidents * 100, 0) / 100 AS ksi_rate_pct
FROM levels
GROUP BY axis, level, position
