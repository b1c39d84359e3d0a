SELECT split, count(*) AS row_count, min(collision_datetime) AS first_time, max(collision_datetime) AS last_time,
    round_even(count(*) FILTER (severity = 1) / count(*) * 1e4, 0) / 1e4 AS share_fatal,
    round_even(count(*) FILTER (severity = 2) / count(*) * 1e4, 0) / 1e4 AS share_serious,
    round_even(count(*) FILTER (severity = 3) / count(*) * 1e4, 0) / 1e4 AS share_slight
FROM split_rows
GROUP BY split
