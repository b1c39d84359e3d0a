SELECT factor, level, count(*) AS accidents, count(*) FILTER (severity <= 2) AS ksi,
    CASE WHEN accidents >= 30 THEN round_even(100 * ksi / accidents * 100, 0) / 100 END AS ksi_rate_pct,
    (row_number() OVER (PARTITION BY factor ORDER BY count(*) DESC, level))::INTEGER AS position
FROM factor_levels
UNPIVOT (level FOR factor IN (COLUMNS(* EXCLUDE (severity))))
GROUP BY factor, level
