SELECT
    collision_index, latitude, longitude, number_of_casualties, number_of_vehicles, temperature_c,
    precipitation_mm, wind_speed_kmh, weather_matched, full_date, year, month, weekday_name, weekday_num,
    is_weekend, season, hour_key, hour_label, time_band, is_peak_hour, police_force_name, nation,
    urban_rural_label, first_road_class_label, road_type_label, speed_limit_label, junction_detail_label,
    weather_conditions_label, road_surface_label, light_conditions_label, temperature_band, precipitation_band,
    wind_band, severity_label, is_ksi
FROM fact_accident
JOIN dim_date USING (date_key)
JOIN dim_time USING (hour_key)
JOIN dim_location USING (location_key)
JOIN dim_road USING (road_key)
JOIN dim_weather USING (weather_key)
JOIN dim_severity USING (severity_key)
