WITH trimmed AS (
    SELECT row_id, CASE WHEN COLUMNS(* EXCLUDE (row_id)) NOT IN (
            '', 'NULL', 'null', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
        THEN regexp_replace(COLUMNS(* EXCLUDE (row_id)), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') END
    FROM raw_collisions
), texts AS (
    SELECT row_id, nullif(nullif(nullif(COLUMNS(* EXCLUDE (row_id)), ''), 'NULL'), '-1')
    FROM (
        SELECT row_id,
            collision_index, date, time, local_authority_ons_district, local_authority_highway,
            lsoa_of_accident_location
        FROM trimmed
    )
), numbers AS (
    SELECT row_id, CASE
        WHEN regexp_full_match(COLUMNS(* EXCLUDE (row_id)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(COLUMNS(* EXCLUDE (row_id)) AS DOUBLE))
        THEN try_cast(COLUMNS(* EXCLUDE (row_id)) AS DOUBLE) END
    FROM trimmed
), whole AS (
    SELECT row_id, CASE WHEN COLUMNS(* EXCLUDE (row_id)) % 1 = 0
        THEN try_cast(COLUMNS(* EXCLUDE (row_id)) AS INTEGER) END
    FROM numbers
)
SELECT
    row_id, raw.source_file, texts.collision_index, whole.collision_year, numbers.latitude, numbers.longitude,
    numbers.location_easting_osgr, numbers.location_northing_osgr, whole.police_force,
    whole.collision_severity, whole.number_of_vehicles, whole.number_of_casualties, texts.date,
    whole.day_of_week, texts.time, texts.local_authority_ons_district, texts.local_authority_highway,
    whole.first_road_class, whole.first_road_number, whole.road_type, whole.speed_limit, whole.junction_detail,
    whole.junction_control, whole.second_road_class, whole.light_conditions, whole.weather_conditions,
    whole.road_surface_conditions, whole.special_conditions_at_site, whole.carriageway_hazards,
    whole.urban_or_rural_area, whole.did_police_officer_attend_scene_of_accident, whole.trunk_road_flag,
    texts.lsoa_of_accident_location,
    CASE WHEN regexp_full_match(texts.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND texts.date NOT LIKE '%/0000'
        THEN try_strptime(texts.date, '%d/%m/%Y')::DATE END AS collision_date,
    CASE WHEN regexp_full_match(texts.time, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]')
        THEN try_cast(split_part(texts.time, ':', 1) AS INTEGER) END AS collision_hour,
    CASE WHEN collision_hour IS NOT NULL
        THEN try_cast(split_part(texts.time, ':', 2) AS INTEGER) END AS collision_minute
FROM raw_collisions AS raw
JOIN texts USING (row_id)
JOIN numbers USING (row_id)
JOIN whole USING (row_id)
