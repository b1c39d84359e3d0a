SELECT
    collision_index, strftime(collision_date, '%Y%m%d')::INTEGER AS date_key, collision_hour AS hour_key,
    location_key, road_key, weather_key, collision_severity AS severity_key, collision_datetime, latitude,
    longitude, lsoa_of_accident_location AS lsoa_code, number_of_vehicles, number_of_casualties,
    n_pedestrian_casualties, n_fatal_casualties, n_serious_casualties, n_child_casualties,
    involves_pedal_cycle, involves_motorcycle, involves_car, involves_bus, involves_goods_vehicle,
    mean_driver_age, youngest_driver_age, weather_matched, temperature_c, precipitation_mm, rain_mm,
    snowfall_cm, wind_speed_kmh, wind_gusts_kmh, cloud_cover_pct, humidity_pct, wmo_weather_code,
    police_attended_label
FROM clean_collisions
JOIN decode_collisions USING (collision_index)
JOIN collision_weather USING (collision_index)
JOIN collision_road_users USING (collision_index)
JOIN (SELECT collision_index, location_key FROM collision_locations NATURAL JOIN dim_location) USING (collision_index)
NATURAL JOIN dim_road
NATURAL JOIN dim_weather
