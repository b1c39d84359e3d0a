SELECT date_trunc('month', collision_datetime)::DATE AS month_start, severity_label, count(*) AS collisions
FROM collision_features
GROUP BY ALL
