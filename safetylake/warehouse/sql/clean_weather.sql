SELECT * REPLACE (
    CASE WHEN temperature_2m BETWEEN -35 AND 45 THEN temperature_2m END AS temperature_2m,
    CASE WHEN precipitation BETWEEN 0 AND 150 THEN precipitation END AS precipitation,
    CASE WHEN wind_speed_10m BETWEEN 0 AND 250 THEN wind_speed_10m END AS wind_speed_10m,
    CASE WHEN relative_humidity_2m BETWEEN 0 AND 100 THEN relative_humidity_2m END AS relative_humidity_2m
)
FROM stage_weather
