SELECT * EXCLUDE (rule_id)
    REPLACE (CASE WHEN age_of_casualty BETWEEN 0 AND 110 THEN age_of_casualty END AS age_of_casualty)
FROM judged_casualties
WHERE rule_id IS NULL
