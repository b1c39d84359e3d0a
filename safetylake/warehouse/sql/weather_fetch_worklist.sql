WITH needed AS (
    SELECT DISTINCT year(collision_date)::INTEGER AS year,
        round_even(latitude, 0)::INTEGER::DOUBLE AS cell_lat, round_even(longitude, 0)::INTEGER::DOUBLE AS cell_lon
    FROM stage_collisions
    WHERE collision_date IS NOT NULL AND latitude BETWEEN 49.8 AND 61.0 AND longitude BETWEEN -8.7 AND 1.9
)
SELECT printf('%.2f_%.2f', cell_lat, cell_lon) AS weather_cell_id, year, cell_lat, cell_lon,
    make_date(year, 1, 1) AS start_date,
    least(make_date(year, 12, 31), DATE '2024-12-27') AS end_date,
    CASE WHEN printf('cell_%.2f_%.2f_%d.json', cell_lat, cell_lon, year) IN (SELECT file_name FROM weather_files)
        THEN 'cached' ELSE 'fetch' END AS status
FROM needed
