SELECT * FROM (VALUES
    ('weekday', 'category', true, NULL, NULL),
    ('police_force', 'category', false, NULL, NULL),
    ('nation', 'category', false, NULL, NULL),
    ('urban_or_rural', 'category', false, NULL, NULL),
    ('first_road_class', 'category', false, NULL, NULL),
    ('road_type', 'category', false, NULL, NULL),
    ('junction_detail', 'category', false, NULL, NULL),
    ('junction_control', 'category', false, NULL, NULL),
    ('light_conditions', 'category', false, NULL, NULL),
    ('weather_conditions', 'category', false, NULL, NULL),
    ('road_surface_conditions', 'category', false, NULL, NULL),
    ('special_conditions_at_site', 'category', false, NULL, NULL),
    ('carriageway_hazards', 'category', false, NULL, NULL),
    ('hour', 'whole', true, 0, 23),
    ('month', 'whole', true, 1, 12),
    ('latitude', 'number', true, 49.8, 61.0),
    ('longitude', 'number', true, -8.7, 1.9),
    ('speed_limit', 'number', false, 10, 70),
    ('number_of_vehicles', 'whole', true, 1, 100),
    ('number_of_casualties', 'whole', true, 1, 100),
    ('temperature_c', 'number', false, -35, 45),
    ('precipitation_mm', 'number', false, 0, 150),
    ('snowfall_cm', 'number', false, 0, 50),
    ('wind_speed_kmh', 'number', false, 0, 250),
    ('wind_gusts_kmh', 'number', false, 0, 300),
    ('cloud_cover_pct', 'number', false, 0, 100),
    ('humidity_pct', 'number', false, 0, 100),
    ('mean_driver_age', 'number', false, 0, 110),
    ('youngest_driver_age', 'number', false, 0, 110),
    ('involves_pedal_cycle', 'flag', false, NULL, NULL),
    ('involves_motorcycle', 'flag', false, NULL, NULL),
    ('involves_car', 'flag', false, NULL, NULL),
    ('involves_bus', 'flag', false, NULL, NULL),
    ('involves_goods_vehicle', 'flag', false, NULL, NULL),
    ('pedestrian_involved', 'flag', false, NULL, NULL)
) AS fields (field, kind, required, low, high)
