SELECT collision_index, weather_cell_id, weather_time,
    temperature_2m AS temperature_c, precipitation AS precipitation_mm, rain AS rain_mm, snowfall AS snowfall_cm,
    wind_speed_10m AS wind_speed_kmh, wind_gusts_10m AS wind_gusts_kmh, cloud_cover AS cloud_cover_pct,
    relative_humidity_2m AS humidity_pct, weather_code AS wmo_weather_code,
    temperature_c IS NOT NULL AS weather_matched,
    CASE WHEN temperature_c >= 20 THEN 'Above 20C' WHEN temperature_c >= 15 THEN '15-20C'
        WHEN temperature_c >= 10 THEN '10-15C' WHEN temperature_c >= 5 THEN '5-10C'
        WHEN temperature_c >= 0 THEN '0-5C' WHEN temperature_c < 0 THEN 'Below 0C'
        ELSE 'Unknown' END AS temperature_band,
    CASE WHEN precipitation_mm > 2 THEN 'Heavy (>2 mm/h)' WHEN precipitation_mm > 0.5 THEN 'Moderate (0.5-2 mm/h)'
        WHEN precipitation_mm > 0 THEN 'Light (<0.5 mm/h)' WHEN precipitation_mm <= 0 THEN 'Dry (0 mm/h)'
        ELSE 'Unknown' END AS precipitation_band,
    CASE WHEN wind_speed_kmh >= 60 THEN 'Gale (60+ km/h)' WHEN wind_speed_kmh >= 40 THEN 'Strong (40-60 km/h)'
        WHEN wind_speed_kmh >= 20 THEN 'Moderate (20-40 km/h)' WHEN wind_speed_kmh < 20 THEN 'Calm/light (<20 km/h)'
        ELSE 'Unknown' END AS wind_band
FROM collision_cells
LEFT JOIN clean_weather USING (weather_cell_id, weather_time)
