SELECT severity_label, severity AS position, count(*) AS collisions,
    round_even(100 * count(*) / sum(count(*)) OVER () * 100, 0) / 100 AS share_pct
FROM collision_features
GROUP BY severity_label, severity
