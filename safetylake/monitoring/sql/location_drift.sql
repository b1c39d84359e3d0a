WITH centres AS (
    SELECT avg(latitude) FILTER (collision_datetime < '2024-07-01') AS lat_a,
        avg(longitude) FILTER (collision_datetime < '2024-07-01') AS lon_a,
        avg(latitude) FILTER (collision_datetime > '2024-09-30') AS lat_b,
        avg(longitude) FILTER (collision_datetime > '2024-09-30') AS lon_b
    FROM collision_features
)
SELECT (SELECT psi FROM feature_drift WHERE feature = 'police_force') AS police_force_psi,
    (SELECT psi FROM feature_drift WHERE feature = 'nation') AS nation_psi,
    lat_a AS reference_latitude, lon_a AS reference_longitude, lat_b AS current_latitude, lon_b AS current_longitude,
    round(2 * 6371 * asin(sqrt(sin(radians(lat_b - lat_a) / 2) ^ 2
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin(radians(lon_b - lon_a) / 2) ^ 2)), 2) AS centroid_shift_km
FROM centres
