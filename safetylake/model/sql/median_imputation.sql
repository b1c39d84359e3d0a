WITH inputs AS (
    SELECT collision_index, split,
        speed_limit, temperature_c, precipitation_mm, snowfall_cm, wind_speed_kmh, wind_gusts_kmh,
        cloud_cover_pct, humidity_pct, mean_driver_age, youngest_driver_age, measured_rain, is_freezing,
        high_speed_road, young_driver, speed_x_vehicles
    FROM split_rows
    JOIN derived_features USING (collision_index)
), gaps AS (
    SELECT collision_index, split, name
    FROM inputs UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (collision_index, split))))
    WHERE value IS NULL
), indicators AS (
    SELECT collision_index, list(name ORDER BY name) AS names
    FROM gaps
    WHERE name IN (SELECT name FROM gaps WHERE split = 'train')
    GROUP BY collision_index
), filled AS (
    SELECT collision_index, coalesce(
        COLUMNS(* EXCLUDE (collision_index, split)),
        median(CASE WHEN split = 'train' THEN COLUMNS(* EXCLUDE (collision_index, split)) END) OVER ()
    )
    FROM inputs
)
SELECT filled.*, coalesce(names, []) AS missing_indicators
FROM filled
LEFT JOIN indicators USING (collision_index)
