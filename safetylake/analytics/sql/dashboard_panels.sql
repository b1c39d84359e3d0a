WITH in_place AS (
    SELECT 'all' AS selection, true AS is_chosen, * FROM accident_view
    UNION ALL
    SELECT 'regional', true, * FROM accident_view
    WHERE year = 2024 AND nation IN ('Wales', 'Scotland') AND urban_rural_label = 'Rural'
    UNION ALL
    SELECT 'force', police_force_name = 'Capital Ring' AND is_ksi, * FROM accident_view
), collision_levels AS (
    SELECT selection, severity_label, number_of_casualties, weather_matched, unnest(map_entries(MAP {
        'total': 'all',
        'month': strftime(full_date, '%Y-%m'),
        'weekday_hour': weekday_name || '|' || hour_key,
        'speed_area': nullif(speed_limit_label, 'Unknown') || '|' || urban_rural_label,
        'hotspot': (latitude / 5e-2)::INTEGER || '|' || (longitude / 5e-2)::INTEGER,
        'Police-recorded weather': weather_conditions_label,
        'Measured precipitation': precipitation_band,
        'Measured temperature': temperature_band,
        'Measured wind': wind_band,
        'Road surface': road_surface_label,
        'Light conditions': light_conditions_label,
        'Speed limit': speed_limit_label,
        'Road type': road_type_label,
        'Road class': first_road_class_label,
        'Junction': junction_detail_label
    }), recursive := true)
    FROM in_place
    WHERE is_chosen
    UNION ALL
    SELECT unnest(['all', 'regional', 'force']), NULL, NULL, NULL, 'total', 'all'
)
SELECT selection, key AS panel, value AS level,
    count(severity_label) AS collisions,
    count(*) FILTER (severity_label = 'Fatal') AS fatal,
    count(*) FILTER (severity_label = 'Serious') AS serious,
    coalesce(sum(number_of_casualties), 0)::BIGINT AS casualties,
    (fatal + serious) / nullif(collisions, 0) AS ksi_rate,
    avg(weather_matched::INTEGER) AS weather_match_rate
FROM collision_levels
WHERE value IS NOT NULL
GROUP BY selection, key, value
HAVING key <> 'hotspot' OR collisions >= 10
UNION ALL
SELECT selection, panel, level, NULL,
    count(*) FILTER (casualty_severity_key = 1), count(*) FILTER (casualty_severity_key = 2), count(*),
    avg((casualty_severity_key <= 2)::INTEGER), NULL
FROM (SELECT selection, casualty_vehicles.* FROM casualty_vehicles JOIN in_place USING (collision_index))
UNPIVOT (level FOR panel IN (vehicle_category, casualty_class, age_band_of_casualty AS 'age_band'))
WHERE (panel, level) <> ('age_band', 'Unknown')
GROUP BY selection, panel, level
