SELECT collision_index, vehicle_reference, strftime(collision_date, '%Y%m%d')::INTEGER AS date_key,
    collision_severity AS collision_severity_key,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'vehicle_type' AND code = v.vehicle_type),
        'Unknown (code ' || v.vehicle_type || ')', 'Unknown') AS vehicle_type,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'vehicle_category' AND code = v.vehicle_type),
        'Unknown (code ' || v.vehicle_type || ')', 'Unknown') AS vehicle_category,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'sex' AND code = v.sex_of_driver),
        'Unknown (code ' || v.sex_of_driver || ')', 'Unknown') AS sex_of_driver,
    age_of_driver::DOUBLE AS age_of_driver,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'age_band' AND code = v.age_band_of_driver),
        'Unknown (code ' || v.age_band_of_driver || ')', 'Unknown') AS age_band_of_driver,
    CASE WHEN engine_capacity_cc > 0 THEN engine_capacity_cc::DOUBLE END AS engine_capacity_cc,
    CASE WHEN age_of_vehicle >= 0 THEN age_of_vehicle::DOUBLE END AS age_of_vehicle
FROM clean_vehicles AS v
JOIN clean_collisions USING (collision_index)
