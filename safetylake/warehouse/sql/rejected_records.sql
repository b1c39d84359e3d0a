WITH hits (rule_id, key, value, source_file) AS (
    SELECT coalesce(rule_id, 'DQ011'), [collision_index], CASE
        WHEN rule_id IN ('DQ001', 'DQ002') THEN collision_index
        WHEN rule_id IN ('DQ003', 'DQ004') THEN date
        WHEN rule_id = 'DQ005' THEN time
        WHEN rule_id = 'DQ006' THEN collision_severity::VARCHAR
        WHEN rule_id IN ('DQ007', 'DQ008') THEN latitude::VARCHAR
        WHEN rule_id = 'DQ009' THEN number_of_vehicles::VARCHAR
        WHEN rule_id = 'DQ010' THEN number_of_casualties::VARCHAR
        ELSE speed_limit::VARCHAR END, source_file
    FROM judged_collisions
    WHERE rule_id IS NOT NULL OR speed_limit NOT IN (-1, 15, 20, 30, 40, 50, 60, 70)
    UNION ALL
    SELECT coalesce(rule_id, 'DQ103'), [collision_index, vehicle_reference::VARCHAR], CASE rule_id
        WHEN 'DQ101' THEN collision_index
        WHEN 'DQ102' THEN vehicle_reference::VARCHAR
        ELSE age_of_driver::VARCHAR END, source_file
    FROM judged_vehicles
    WHERE rule_id IS NOT NULL OR age_of_driver NOT BETWEEN -1 AND 110
    UNION ALL
    SELECT coalesce(rule_id, 'DQ204'), [collision_index, casualty_reference::VARCHAR], CASE rule_id
        WHEN 'DQ201' THEN collision_index
        WHEN 'DQ202' THEN casualty_reference::VARCHAR
        WHEN 'DQ203' THEN casualty_severity::VARCHAR
        ELSE age_of_casualty::VARCHAR END, source_file
    FROM judged_casualties
    WHERE rule_id IS NOT NULL OR age_of_casualty NOT BETWEEN -1 AND 110
    UNION ALL
    SELECT 'DQ301', [weather_cell_id, weather_time::VARCHAR], temperature_2m::VARCHAR, 'weather'
    FROM stage_weather WHERE temperature_2m NOT BETWEEN -35 AND 45
    UNION ALL
    SELECT 'DQ302', [weather_cell_id, weather_time::VARCHAR], precipitation::VARCHAR, 'weather'
    FROM stage_weather WHERE precipitation NOT BETWEEN 0 AND 150
    UNION ALL
    SELECT 'DQ303', [weather_cell_id, weather_time::VARCHAR], wind_speed_10m::VARCHAR, 'weather'
    FROM stage_weather WHERE wind_speed_10m NOT BETWEEN 0 AND 250
    UNION ALL
    SELECT 'DQ304', [weather_cell_id, weather_time::VARCHAR], relative_humidity_2m::VARCHAR, 'weather'
    FROM stage_weather WHERE relative_humidity_2m NOT BETWEEN 0 AND 100
)
SELECT 'run1' AS run_id, table_name,
    array_to_string([coalesce(part, '<null>') FOR part IN key], '|') AS record_id,
    rule_id, action, field, coalesce(value, '<null>') AS value, description, source_file
FROM hits
JOIN quality_rules USING (rule_id)
