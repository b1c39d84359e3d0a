SELECT h::INTEGER AS hour_key, printf('%02d:00', h) AS hour_label,
    CASE WHEN h <= 5 THEN 'Night (00-05)' WHEN h <= 9 THEN 'Morning peak (06-09)'
        WHEN h <= 15 THEN 'Daytime (10-15)' WHEN h <= 19 THEN 'Evening peak (16-19)'
        ELSE 'Late evening (20-23)' END AS time_band,
    h BETWEEN 7 AND 9 OR h BETWEEN 16 AND 18 AS is_peak_hour
FROM range(24) AS hours (h)
