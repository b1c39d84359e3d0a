SELECT lat_step, lon_step, count(collision_index) AS nearby_collisions, count(*) FILTER (severity <= 2) AS nearby_ksi,
    coalesce(sum(number_of_casualties), 0)::BIGINT AS nearby_casualties
FROM hotspot_map_cells
LEFT JOIN collision_features
    ON 2 * 6371 * asin(sqrt(sin(radians(latitude - cell_lat) / 2) ^ 2
        + cos(radians(cell_lat)) * cos(radians(latitude)) * sin(radians(longitude - cell_lon) / 2) ^ 2)) <= 2
GROUP BY lat_step, lon_step
