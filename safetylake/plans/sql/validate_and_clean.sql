WITH sizes (table_name, input_rows, clean_rows) AS (
    VALUES
        ('collisions', (SELECT count(*) FROM stage_collisions), (SELECT count(*) FROM clean_collisions)),
        ('vehicles', (SELECT count(*) FROM stage_vehicles), (SELECT count(*) FROM clean_vehicles)),
        ('casualties', (SELECT count(*) FROM stage_casualties), (SELECT count(*) FROM clean_casualties)),
        ('weather_hourly', (SELECT count(*) FROM stage_weather), (SELECT count(*) FROM clean_weather))
)
SELECT table_name, input_rows, clean_rows,
    count(*) FILTER (action = 'REJECT') AS rejected_rows,
    count(*) FILTER (action = 'NULLIFY') AS nullified_values,
    (SELECT reject_rate FROM collision_gate) AS collision_reject_rate,
    (SELECT reject_rate <= 0.05 FROM collision_gate) AS gate_passed
FROM sizes
LEFT JOIN rejected_records USING (table_name)
GROUP BY table_name, input_rows, clean_rows
