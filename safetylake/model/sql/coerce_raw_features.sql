WITH records AS (
    SELECT request_id, record_no, map(list(field), list({
        'text': coalesce(text, 'Unknown'),
        'number': number,
        'flag': CASE WHEN text IN ('true', 'True') THEN 1 WHEN text IN ('false', 'False') THEN 0
            WHEN sent_type <> 'VARCHAR' AND number IN (0, 1) THEN number END
    })) AS sent
    FROM request_values
    GROUP BY request_id, record_no
)
SELECT request_id, record_no,
    sent['weekday'].text AS weekday,
    sent['police_force'].text AS police_force,
    sent['nation'].text AS nation,
    sent['urban_or_rural'].text AS urban_or_rural,
    sent['first_road_class'].text AS first_road_class,
    sent['road_type'].text AS road_type,
    sent['junction_detail'].text AS junction_detail,
    sent['junction_control'].text AS junction_control,
    sent['light_conditions'].text AS light_conditions,
    sent['weather_conditions'].text AS weather_conditions,
    sent['road_surface_conditions'].text AS road_surface_conditions,
    sent['special_conditions_at_site'].text AS special_conditions_at_site,
    sent['carriageway_hazards'].text AS carriageway_hazards,
    sent['hour'].number AS hour,
    sent['month'].number AS month,
    sent['latitude'].number AS latitude,
    sent['longitude'].number AS longitude,
    sent['speed_limit'].number AS speed_limit,
    sent['number_of_vehicles'].number AS number_of_vehicles,
    sent['number_of_casualties'].number AS number_of_casualties,
    sent['temperature_c'].number AS temperature_c,
    sent['precipitation_mm'].number AS precipitation_mm,
    sent['snowfall_cm'].number AS snowfall_cm,
    sent['wind_speed_kmh'].number AS wind_speed_kmh,
    sent['wind_gusts_kmh'].number AS wind_gusts_kmh,
    sent['cloud_cover_pct'].number AS cloud_cover_pct,
    sent['humidity_pct'].number AS humidity_pct,
    sent['mean_driver_age'].number AS mean_driver_age,
    sent['youngest_driver_age'].number AS youngest_driver_age,
    sent['involves_pedal_cycle'].flag AS involves_pedal_cycle,
    sent['involves_motorcycle'].flag AS involves_motorcycle,
    sent['involves_car'].flag AS involves_car,
    sent['involves_bus'].flag AS involves_bus,
    sent['involves_goods_vehicle'].flag AS involves_goods_vehicle,
    sent['pedestrian_involved'].flag AS pedestrian_involved
FROM records
