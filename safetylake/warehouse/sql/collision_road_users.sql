WITH vehicles AS (
    SELECT collision_index, list(label) AS kinds, avg(age_of_driver) AS mean_age, min(age_of_driver) AS least_age
    FROM clean_vehicles
    LEFT JOIN code_labels ON code_list = 'vehicle_category' AND code = vehicle_type
    GROUP BY ALL
)
SELECT collision_index,
    coalesce(list_contains(kinds, 'Pedal cycle'), false) AS involves_pedal_cycle,
    coalesce(list_contains(kinds, 'Motorcycle'), false) AS involves_motorcycle,
    coalesce(list_contains(kinds, 'Car'), false) AS involves_car,
    coalesce(list_contains(kinds, 'Bus'), false) AS involves_bus,
    coalesce(list_contains(kinds, 'Goods vehicle'), false) AS involves_goods_vehicle,
    mean_age AS mean_driver_age,
    least_age::DOUBLE AS youngest_driver_age,
    (count(*) FILTER (casualty_class = 3))::INTEGER AS n_pedestrian_casualties,
    (count(*) FILTER (casualty_severity = 1))::INTEGER AS n_fatal_casualties,
    (count(*) FILTER (casualty_severity = 2))::INTEGER AS n_serious_casualties,
    (count(*) FILTER (age_of_casualty < 16))::INTEGER AS n_child_casualties
FROM clean_collisions
LEFT JOIN vehicles USING (collision_index)
LEFT JOIN clean_casualties USING (collision_index)
GROUP BY collision_index, kinds, mean_age, least_age
