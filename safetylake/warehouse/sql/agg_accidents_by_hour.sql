SELECT year, weekday_num, weekday_name, hour_key,
    count(*) AS accidents,
    count(*) FILTER (severity_label = 'Fatal') AS fatal,
    count(*) FILTER (severity_label = 'Serious') AS serious,
    count(*) FILTER (severity_label = 'Slight') AS slight,
    sum(number_of_casualties)::BIGINT AS casualties,
    round_even((fatal + serious) / accidents * 1e4, 0) / 1e4 AS ksi_rate
FROM accident_view
GROUP BY year, weekday_num, weekday_name, hour_key
