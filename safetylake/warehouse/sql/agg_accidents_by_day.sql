SELECT full_date, year, weekday_name, is_weekend,
    count(*) AS accidents,
    count(*) FILTER (severity_label = 'Fatal') AS fatal,
    count(*) FILTER (severity_label = 'Serious') AS serious,
    count(*) FILTER (severity_label = 'Slight') AS slight,
    sum(number_of_casualties)::BIGINT AS casualties,
    round_even((fatal + serious) / accidents * 1e4, 0) / 1e4 AS ksi_rate,
    avg(temperature_c) AS mean_temperature_c,
    avg(precipitation_mm) AS mean_precipitation_mm
FROM accident_view
GROUP BY full_date, year, weekday_name, is_weekend
