SELECT k.*, coalesce(vehicle_category, 'Unknown') AS vehicle_category
FROM fact_casualty AS k
LEFT JOIN fact_vehicle USING (collision_index, vehicle_reference)
