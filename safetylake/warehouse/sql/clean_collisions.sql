SELECT * EXCLUDE (rule_id)
    REPLACE (CASE WHEN speed_limit IN (15, 20, 30, 40, 50, 60, 70) THEN speed_limit END AS speed_limit)
FROM judged_collisions
WHERE rule_id IS NULL
