-- A cast from DOUBLE to INTEGER rounds halves to even.
SELECT (latitude / 5e-2)::INTEGER AS lat_step, (longitude / 5e-2)::INTEGER AS lon_step,
    lat_step * 5e-2 AS cell_lat, lon_step * 5e-2 AS cell_lon,
    count(*) AS collisions, count(*) FILTER (severity <= 2) AS ksi,
    round_even(100 * ksi / collisions * 10, 0) / 10 AS ksi_rate_pct
FROM collision_features
GROUP BY lat_step, lon_step
HAVING collisions >= 10
