SELECT factor, level,
    count(*) AS accidents,
    count(*) FILTER (severity_label = 'Fatal') AS fatal,
    count(*) FILTER (severity_label = 'Serious') AS serious,
    count(*) FILTER (severity_label = 'Slight') AS slight,
    sum(number_of_casualties)::BIGINT AS casualties,
    round_even((fatal + serious) / accidents * 1e4, 0) / 1e4 AS ksi_rate
FROM accident_view
UNPIVOT (level FOR factor IN (
    weather_conditions_label AS 'Weather condition (police)', road_surface_label AS 'Road surface',
    light_conditions_label AS 'Light conditions', precipitation_band AS 'Precipitation (measured)',
    temperature_band AS 'Temperature (measured)', wind_band AS 'Wind (measured)',
    speed_limit_label AS 'Speed limit', urban_rural_label AS 'Urban / rural',
    junction_detail_label AS 'Junction', time_band AS 'Time band'
))
GROUP BY factor, level
