WITH bodies AS MATERIALIZED (
    SELECT file_name, body::JSON AS body, body ->> 'requested_cell_id' AS weather_cell_id
    FROM weather_files
    WHERE json_valid(body)
), entries AS (
    SELECT file_name, weather_cell_id,
        unnest(range(json_array_length(body, '$.hourly.time')::BIGINT)) AS position,
        unnest(body ->> '$.hourly.time[*]') AS time,
        unnest(body ->> '$.hourly.temperature_2m[*]') AS temperature_2m,
        unnest(body ->> '$.hourly.precipitation[*]') AS precipitation,
        unnest(body ->> '$.hourly.rain[*]') AS rain,
        unnest(body ->> '$.hourly.snowfall[*]') AS snowfall,
        unnest(body ->> '$.hourly.wind_speed_10m[*]') AS wind_speed_10m,
        unnest(body ->> '$.hourly.wind_gusts_10m[*]') AS wind_gusts_10m,
        unnest(body ->> '$.hourly.cloud_cover[*]') AS cloud_cover,
        unnest(body ->> '$.hourly.relative_humidity_2m[*]') AS relative_humidity_2m,
        unnest(body ->> '$.hourly.weather_code[*]') AS weather_code
    FROM bodies
), firsts AS (
    SELECT weather_cell_id, try_strptime(time, '%Y-%m-%dT%H:%M') AS weather_time,
        * EXCLUDE (file_name, weather_cell_id, position, time)
    FROM entries
    WHERE weather_cell_id IS NOT NULL AND position IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY weather_cell_id, weather_time ORDER BY file_name, position) = 1
)
SELECT weather_cell_id, weather_time,
    CASE WHEN isfinite(try_cast(COLUMNS(* EXCLUDE (weather_cell_id, weather_time)) AS DOUBLE))
        THEN try_cast(COLUMNS(* EXCLUDE (weather_cell_id, weather_time)) AS DOUBLE) END
FROM firsts
