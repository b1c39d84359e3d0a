WITH entries AS MATERIALIZED (
    SELECT line_no, line::JSON AS entry FROM prediction_log WHERE json_valid(line)
)
SELECT line_no,
    CASE WHEN regexp_matches(entry ->> 'timestamp', 'T.*(Z|[+-][0-9:]+)$')
        THEN make_timestamp(epoch_us(try_cast(entry ->> 'timestamp' AS TIMESTAMPTZ))) END AS logged_at,
    entry ->> 'status' AS status,
    entry ->> 'error' AS error,
    entry ->> 'model_version' AS model_version,
    (entry ->> 'latency_ms')::DOUBLE AS latency_ms,
    entry ->> 'predicted_severity' AS predicted_severity,
    (entry ->> '$.probabilities.Fatal')::DOUBLE AS p_fatal,
    (entry ->> '$.probabilities.Serious')::DOUBLE AS p_serious,
    (entry ->> '$.probabilities.Slight')::DOUBLE AS p_slight,
    entry ->> '$.input.weekday' AS weekday,
    entry ->> '$.input.police_force' AS police_force,
    entry ->> '$.input.nation' AS nation,
    entry ->> '$.input.urban_or_rural' AS urban_or_rural,
    entry ->> '$.input.first_road_class' AS first_road_class,
    entry ->> '$.input.road_type' AS road_type,
    entry ->> '$.input.junction_detail' AS junction_detail,
    entry ->> '$.input.junction_control' AS junction_control,
    entry ->> '$.input.light_conditions' AS light_conditions,
    entry ->> '$.input.weather_conditions' AS weather_conditions,
    entry ->> '$.input.road_surface_conditions' AS road_surface_conditions,
    entry ->> '$.input.special_conditions_at_site' AS special_conditions_at_site,
    entry ->> '$.input.carriageway_hazards' AS carriageway_hazards,
    (entry ->> '$.input.hour')::DOUBLE AS hour,
    (entry ->> '$.input.month')::DOUBLE AS month,
    (entry ->> '$.input.latitude')::DOUBLE AS latitude,
    (entry ->> '$.input.longitude')::DOUBLE AS longitude,
    (entry ->> '$.input.speed_limit')::DOUBLE AS speed_limit,
    (entry ->> '$.input.number_of_vehicles')::DOUBLE AS number_of_vehicles,
    (entry ->> '$.input.number_of_casualties')::DOUBLE AS number_of_casualties,
    (entry ->> '$.input.temperature_c')::DOUBLE AS temperature_c,
    (entry ->> '$.input.precipitation_mm')::DOUBLE AS precipitation_mm,
    (entry ->> '$.input.snowfall_cm')::DOUBLE AS snowfall_cm,
    (entry ->> '$.input.wind_speed_kmh')::DOUBLE AS wind_speed_kmh,
    (entry ->> '$.input.wind_gusts_kmh')::DOUBLE AS wind_gusts_kmh,
    (entry ->> '$.input.cloud_cover_pct')::DOUBLE AS cloud_cover_pct,
    (entry ->> '$.input.humidity_pct')::DOUBLE AS humidity_pct,
    (entry ->> '$.input.mean_driver_age')::DOUBLE AS mean_driver_age,
    (entry ->> '$.input.youngest_driver_age')::DOUBLE AS youngest_driver_age,
    (entry ->> '$.input.involves_pedal_cycle')::BOOLEAN AS involves_pedal_cycle,
    (entry ->> '$.input.involves_motorcycle')::BOOLEAN AS involves_motorcycle,
    (entry ->> '$.input.involves_car')::BOOLEAN AS involves_car,
    (entry ->> '$.input.involves_bus')::BOOLEAN AS involves_bus,
    (entry ->> '$.input.involves_goods_vehicle')::BOOLEAN AS involves_goods_vehicle,
    (entry ->> '$.input.pedestrian_involved')::BOOLEAN AS pedestrian_involved
FROM entries
WHERE json_type(entry) = 'OBJECT'
