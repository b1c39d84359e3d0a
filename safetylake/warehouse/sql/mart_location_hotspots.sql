WITH placed AS (
    SELECT round(floor(latitude / 5e-2) * 5e-2 + 25e-3, 4) AS hotspot_lat,
        round(floor(longitude / 5e-2) * 5e-2 + 25e-3, 4) AS hotspot_lon,
        severity_label, number_of_casualties, police_force_name AS force,
        count(*) OVER (PARTITION BY hotspot_lat, hotspot_lon, police_force_name) AS by_force
    FROM clean_collisions
    JOIN decode_collisions USING (collision_index)
)
SELECT printf('%.3f_%.3f', hotspot_lat, hotspot_lon) AS hotspot_id, hotspot_lat, hotspot_lon,
    count(*) AS accidents,
    count(*) FILTER (severity_label = 'Fatal') AS fatal,
    count(*) FILTER (severity_label = 'Serious') AS serious,
    count(*) FILTER (severity_label = 'Slight') AS slight,
    sum(number_of_casualties)::BIGINT AS casualties,
    round_even((fatal + serious) / accidents * 1e4, 0) / 1e4 AS ksi_rate,
    first(force ORDER BY by_force DESC, force) AS police_force_name
FROM placed
GROUP BY hotspot_lat, hotspot_lon
