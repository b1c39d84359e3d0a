SELECT * FROM (VALUES
    ('DQ001', 'collisions', 'REJECT', 'collision_index', 'the report has no collision index'),
    ('DQ002', 'collisions', 'REJECT', 'collision_index', 'an earlier report has the same collision index'),
    ('DQ003', 'collisions', 'REJECT', 'date', 'the date is no day/month/year'),
    ('DQ004', 'collisions', 'REJECT', 'date', 'the date is in no reporting year'),
    ('DQ005', 'collisions', 'REJECT', 'time', 'the time is no hour:minute'),
    ('DQ006', 'collisions', 'REJECT', 'collision_severity', 'the collision is ungraded'),
    ('DQ007', 'collisions', 'REJECT', 'latitude', 'a coordinate is absent'),
    ('DQ008', 'collisions', 'REJECT', 'latitude', 'the place is not in or near Great Britain'),
    ('DQ009', 'collisions', 'REJECT', 'number_of_vehicles', 'the report counts no vehicle'),
    ('DQ010', 'collisions', 'REJECT', 'number_of_casualties', 'the report counts no casualty'),
    ('DQ011', 'collisions', 'NULLIFY', 'speed_limit', 'no sign shows this limit'),
    ('DQ101', 'vehicles', 'REJECT', 'collision_index', 'the vehicle belongs to no clean collision'),
    ('DQ102', 'vehicles', 'REJECT', 'vehicle_reference', 'the collision already has a vehicle of this number'),
    ('DQ103', 'vehicles', 'NULLIFY', 'age_of_driver', 'age_of_driver lies outside 0..110'),
    ('DQ201', 'casualties', 'REJECT', 'collision_index', 'the casualty belongs to no clean collision'),
    ('DQ202', 'casualties', 'REJECT', 'casualty_reference', 'the collision already has a casualty of this number'),
    ('DQ203', 'casualties', 'REJECT', 'casualty_severity', 'the injury is ungraded'),
    ('DQ204', 'casualties', 'NULLIFY', 'age_of_casualty', 'age_of_casualty lies outside 0..110'),
    ('DQ301', 'weather_hourly', 'NULLIFY', 'temperature_2m', 'temperature_2m lies outside -35..45'),
    ('DQ302', 'weather_hourly', 'NULLIFY', 'precipitation', 'precipitation lies outside 0..150'),
    ('DQ303', 'weather_hourly', 'NULLIFY', 'wind_speed_10m', 'wind_speed_10m lies outside 0..250'),
    ('DQ304', 'weather_hourly', 'NULLIFY', 'relative_humidity_2m', 'relative_humidity_2m lies outside 0..100')
) AS rules (rule_id, table_name, action, field, description)
