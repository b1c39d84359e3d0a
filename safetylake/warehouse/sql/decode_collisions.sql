SELECT collision_index,
    collision_date + make_time(collision_hour, collision_minute, 0) AS collision_datetime,
    ['Fatal', 'Serious', 'Slight'][collision_severity] AS severity_label,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'first_road_class' AND code = c.first_road_class),
        'Unknown (code ' || c.first_road_class || ')', 'Unknown') AS first_road_class_label,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'road_type' AND code = c.road_type),
        'Unknown (code ' || c.road_type || ')', 'Unknown') AS road_type_label,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'junction_detail' AND code = c.junction_detail),
        'Unknown (code ' || c.junction_detail || ')', 'Unknown') AS junction_detail_label,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'junction_control' AND code = c.junction_control),
        'Unknown (code ' || c.junction_control || ')', 'Unknown') AS junction_control_label,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'light_conditions' AND code = c.light_conditions),
        'Unknown (code ' || c.light_conditions || ')', 'Unknown') AS light_conditions_label,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'weather_conditions' AND code = c.weather_conditions),
        'Unknown (code ' || c.weather_conditions || ')', 'Unknown') AS weather_conditions_label,
    coalesce((SELECT label FROM code_labels
            WHERE code_list = 'road_surface_conditions' AND code = c.road_surface_conditions),
        'Unknown (code ' || c.road_surface_conditions || ')', 'Unknown') AS road_surface_label,
    coalesce((SELECT label FROM code_labels
            WHERE code_list = 'special_conditions_at_site' AND code = c.special_conditions_at_site),
        'Unknown (code ' || c.special_conditions_at_site || ')', 'Unknown') AS special_conditions_label,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'carriageway_hazards' AND code = c.carriageway_hazards),
        'Unknown (code ' || c.carriageway_hazards || ')', 'Unknown') AS carriageway_hazards_label,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'urban_or_rural_area' AND code = c.urban_or_rural_area),
        'Unknown (code ' || c.urban_or_rural_area || ')', 'Unknown') AS urban_rural_label,
    coalesce((SELECT label FROM code_labels
            WHERE code_list = 'police_attended' AND code = c.did_police_officer_attend_scene_of_accident),
        'Unknown (code ' || c.did_police_officer_attend_scene_of_accident || ')', 'Unknown') AS police_attended_label,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'police_force' AND code = c.police_force),
        'Unknown (code ' || c.police_force || ')', 'Unknown') AS police_force_name,
    coalesce((SELECT label FROM code_labels WHERE code_list = 'nation' AND code = c.police_force),
        'Unknown (code ' || c.police_force || ')', 'Unknown') AS nation,
    coalesce(speed_limit::VARCHAR, 'Unknown') AS speed_limit_label
FROM clean_collisions AS c
