WITH selected AS (
    SELECT 'all' AS selection, * FROM accident_view
    UNION ALL
    SELECT 'regional', * FROM accident_view
    WHERE year = 2024 AND nation IN ('Wales', 'Scotland') AND urban_rural_label = 'Rural'
    UNION ALL
    SELECT 'force', * FROM accident_view
    WHERE police_force_name = 'Capital Ring' AND severity_label IN ('Fatal', 'Serious')
)
SELECT selection,
    count(collision_index) AS collisions,
    count(*) FILTER (severity_label = 'Fatal') AS fatal,
    count(*) FILTER (severity_label = 'Serious') AS serious,
    coalesce(sum(number_of_casualties), 0)::BIGINT AS casualties,
    (fatal + serious) / nullif(collisions, 0) AS ksi_rate,
    avg(weather_matched::INTEGER) AS weather_match_rate
FROM (VALUES ('all'), ('regional'), ('force')) AS selections (selection)
LEFT JOIN selected USING (selection)
GROUP BY selection
