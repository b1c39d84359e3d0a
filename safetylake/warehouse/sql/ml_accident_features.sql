SELECT collision_index, collision_datetime, year(collision_date)::INTEGER AS year,
    month(collision_date)::INTEGER AS month, dayname(collision_date) AS weekday, collision_hour AS hour,
    latitude, longitude, weather_cell_id, police_force_name AS police_force, nation, local_authority_ons_district,
    urban_rural_label AS urban_or_rural, first_road_class_label AS first_road_class, road_type_label AS road_type,
    speed_limit::DOUBLE AS speed_limit, junction_detail_label AS junction_detail,
    junction_control_label AS junction_control, light_conditions_label AS light_conditions,
    weather_conditions_label AS weather_conditions, road_surface_label AS road_surface_conditions,
    special_conditions_label AS special_conditions_at_site, carriageway_hazards_label AS carriageway_hazards,
    number_of_vehicles, number_of_casualties, temperature_c, precipitation_mm, snowfall_cm, wind_speed_kmh,
    wind_gusts_kmh, cloud_cover_pct, humidity_pct, weather_matched, involves_pedal_cycle, involves_motorcycle,
    involves_car, involves_bus, involves_goods_vehicle, n_pedestrian_casualties > 0 AS pedestrian_involved,
    mean_driver_age, youngest_driver_age, collision_severity AS severity, severity_label
FROM clean_collisions
JOIN decode_collisions USING (collision_index)
JOIN collision_weather USING (collision_index)
JOIN collision_road_users USING (collision_index)
