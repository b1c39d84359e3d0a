SELECT count(*) AS collisions_in, count(*) FILTER (rule_id IS NULL) AS collisions_clean,
    1 - collisions_clean / greatest(collisions_in, 1) AS reject_rate
FROM judged_collisions
