SELECT collision_index, casualty_reference, vehicle_reference,
    strftime(collision_date, '%Y%m%d')::INTEGER AS date_key,
    k.casualty_severity AS casualty_severity_key,
    ['Fatal', 'Serious', 'Slight'][k.casualty_severity] AS casualty_severity,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'casualty_class' AND code = k.casualty_class),
        'Unknown (code ' || k.casualty_class || ')', 'Unknown') AS casualty_class,
    coalesce(CASE WHEN casualty_type = 0 THEN 'Pedestrian' END,
        (SELECT label FROM code_labels WHERE code_list = 'vehicle_category' AND code = k.casualty_type),
        'Unknown (code ' || k.casualty_type || ')', 'Unknown') AS casualty_type_group,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'sex' AND code = k.sex_of_casualty),
        'Unknown (code ' || k.sex_of_casualty || ')', 'Unknown') AS sex_of_casualty,
    age_of_casualty::DOUBLE AS age_of_casualty,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'age_band' AND code = k.age_band_of_casualty),
        'Unknown (code ' || k.age_band_of_casualty || ')', 'Unknown') AS age_band_of_casualty
FROM clean_casualties AS k
JOIN clean_collisions USING (collision_index)
