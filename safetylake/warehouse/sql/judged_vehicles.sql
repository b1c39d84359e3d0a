SELECT *, CASE
    WHEN collision_index IS NULL OR collision_index NOT IN (SELECT collision_index FROM clean_collisions)
        THEN 'DQ101'
    WHEN row_number() OVER (PARTITION BY collision_index, vehicle_reference ORDER BY row_id) > 1 THEN 'DQ102'
    END AS rule_id
FROM stage_vehicles
