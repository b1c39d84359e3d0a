SELECT collision_index,
    sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    (weekday IN ('Saturday', 'Sunday'))::DOUBLE AS is_weekend,
    (light_conditions LIKE 'Darkness%')::DOUBLE AS is_dark,
    (light_conditions IN ('Darkness - lights unlit', 'Darkness - no lighting'))::DOUBLE AS is_dark_unlit,
    (road_surface_conditions IN ('Wet or damp', 'Snow', 'Frost or ice', 'Flood over 3cm deep'))::DOUBLE
        AS is_wet_or_icy,
    (precipitation_mm > 0.1)::DOUBLE AS measured_rain,
    (temperature_c <= 0)::DOUBLE AS is_freezing,
    (speed_limit >= 60)::DOUBLE AS high_speed_road,
    (junction_detail NOT IN ('Not at junction', 'Unknown'))::DOUBLE AS at_junction,
    (number_of_vehicles = 1)::DOUBLE AS single_vehicle,
    (youngest_driver_age < 25)::DOUBLE AS young_driver,
    (involves_pedal_cycle OR involves_motorcycle OR pedestrian_involved)::DOUBLE AS vulnerable_road_user,
    speed_limit * number_of_vehicles AS speed_x_vehicles,
    number_of_casualties / greatest(number_of_vehicles, 1) AS casualties_per_vehicle
FROM collision_features
