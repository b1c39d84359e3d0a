WITH week AS (
    SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS weekday,
        unnest(range(1, 8))::INTEGER AS weekday_num
)
SELECT weekday, weekday_num,
    nullif(count(*) FILTER (hour = 0), 0) AS h00, nullif(count(*) FILTER (hour = 1), 0) AS h01,
    nullif(count(*) FILTER (hour = 2), 0) AS h02, nullif(count(*) FILTER (hour = 3), 0) AS h03,
    nullif(count(*) FILTER (hour = 4), 0) AS h04, nullif(count(*) FILTER (hour = 5), 0) AS h05,
    nullif(count(*) FILTER (hour = 6), 0) AS h06, nullif(count(*) FILTER (hour = 7), 0) AS h07,
    nullif(count(*) FILTER (hour = 8), 0) AS h08, nullif(count(*) FILTER (hour = 9), 0) AS h09,
    nullif(count(*) FILTER (hour = 10), 0) AS h10, nullif(count(*) FILTER (hour = 11), 0) AS h11,
    nullif(count(*) FILTER (hour = 12), 0) AS h12, nullif(count(*) FILTER (hour = 13), 0) AS h13,
    nullif(count(*) FILTER (hour = 14), 0) AS h14, nullif(count(*) FILTER (hour = 15), 0) AS h15,
    nullif(count(*) FILTER (hour = 16), 0) AS h16, nullif(count(*) FILTER (hour = 17), 0) AS h17,
    nullif(count(*) FILTER (hour = 18), 0) AS h18, nullif(count(*) FILTER (hour = 19), 0) AS h19,
    nullif(count(*) FILTER (hour = 20), 0) AS h20, nullif(count(*) FILTER (hour = 21), 0) AS h21,
    nullif(count(*) FILTER (hour = 22), 0) AS h22, nullif(count(*) FILTER (hour = 23), 0) AS h23
FROM week
LEFT JOIN collision_features USING (weekday)
GROUP BY weekday, weekday_num
