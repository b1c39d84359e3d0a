SELECT speed_limit::INTEGER AS speed_limit, urban_or_rural,
    count(*) AS accidents, count(*) FILTER (severity <= 2) AS ksi,
    round_even(100 * ksi / accidents * 100, 0) / 100 AS ksi_rate_pct
FROM collision_features
WHERE speed_limit IS NOT NULL
GROUP BY 1, 2
