WITH names AS (
    SELECT [
        'weekday', 'police_force', 'nation', 'urban_or_rural', 'first_road_class', 'road_type',
        'junction_detail', 'junction_control', 'light_conditions', 'weather_conditions',
        'road_surface_conditions', 'special_conditions_at_site', 'carriageway_hazards', 'hour', 'month',
        'latitude', 'longitude', 'speed_limit', 'number_of_vehicles', 'number_of_casualties', 'temperature_c',
        'precipitation_mm', 'snowfall_cm', 'wind_speed_kmh', 'wind_gusts_kmh', 'cloud_cover_pct',
        'humidity_pct', 'mean_driver_age', 'youngest_driver_age', 'involves_pedal_cycle',
        'involves_motorcycle', 'involves_car', 'involves_bus', 'involves_goods_vehicle', 'pedestrian_involved'
    ] AS features
), numbered AS (
    SELECT unnest(features) AS feature, generate_subscripts(features, 1) AS ordinal FROM names
)
SELECT *, CASE WHEN ordinal <= 13 THEN 'category' WHEN ordinal <= 29 THEN 'number' ELSE 'flag' END AS kind
FROM numbered
