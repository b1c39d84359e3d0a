SELECT collision_index,
    printf('%d.00_%d.00', round_even(latitude, 0)::INTEGER, round_even(longitude, 0)::INTEGER) AS weather_cell_id,
    collision_date + make_time(collision_hour, 0, 0) AS weather_time
FROM clean_collisions
