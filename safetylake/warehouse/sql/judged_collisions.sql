SELECT *, CASE
    WHEN collision_index IS NULL THEN 'DQ001'
    WHEN row_number() OVER (PARTITION BY collision_index ORDER BY row_id) > 1 THEN 'DQ002'
    WHEN collision_date IS NULL THEN 'DQ003'
    WHEN year(collision_date) NOT IN (2023, 2024) THEN 'DQ004'
    WHEN collision_hour IS NULL THEN 'DQ005'
    WHEN coalesce(collision_severity, 0) NOT IN (1, 2, 3) THEN 'DQ006'
    WHEN latitude IS NULL OR longitude IS NULL THEN 'DQ007'
    WHEN latitude NOT BETWEEN 49.8 AND 61.0 OR longitude NOT BETWEEN -8.7 AND 1.9 THEN 'DQ008'
    WHEN coalesce(number_of_vehicles, 0) < 1 THEN 'DQ009'
    WHEN coalesce(number_of_casualties, 0) < 1 THEN 'DQ010'
    END AS rule_id
FROM stage_collisions
