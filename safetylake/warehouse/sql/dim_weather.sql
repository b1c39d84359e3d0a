WITH members AS (
    SELECT DISTINCT
        weather_conditions_label, road_surface_label, light_conditions_label, temperature_band,
        precipitation_band, wind_band
    FROM decode_collisions
    JOIN collision_weather USING (collision_index)
)
SELECT (row_number() OVER (ORDER BY members))::INTEGER AS weather_key, * FROM members
