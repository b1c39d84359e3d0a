SELECT severity,
    weather_conditions AS "Police-recorded weather", road_surface_conditions AS "Road surface",
    light_conditions AS "Light conditions", road_type AS "Road type", first_road_class AS "Road class",
    junction_detail AS "Junction", coalesce(speed_limit::BIGINT::VARCHAR, 'Unknown') AS "Speed limit",
    CASE WHEN precipitation_mm > 2 THEN 'Heavy (>2 mm/h)' WHEN precipitation_mm > 0.5 THEN 'Moderate (0.5-2 mm/h)'
        WHEN precipitation_mm > 0 THEN 'Light (<0.5 mm/h)' WHEN precipitation_mm <= 0 THEN 'Dry (0 mm/h)'
        ELSE 'Unknown' END AS "Measured precipitation",
    CASE WHEN temperature_c >= 20 THEN 'Above 20C' WHEN temperature_c >= 15 THEN '15-20C'
        WHEN temperature_c >= 10 THEN '10-15C' WHEN temperature_c >= 5 THEN '5-10C'
        WHEN temperature_c >= 0 THEN '0-5C' WHEN temperature_c < 0 THEN 'Below 0C'
        ELSE 'Unknown' END AS "Measured temperature",
    CASE WHEN wind_speed_kmh >= 60 THEN 'Gale (60+ km/h)' WHEN wind_speed_kmh >= 40 THEN 'Strong (40-60 km/h)'
        WHEN wind_speed_kmh >= 20 THEN 'Moderate (20-40 km/h)' WHEN wind_speed_kmh < 20 THEN 'Calm/light (<20 km/h)'
        ELSE 'Unknown' END AS "Measured wind"
FROM collision_features
