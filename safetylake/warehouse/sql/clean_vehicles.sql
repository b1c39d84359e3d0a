SELECT * EXCLUDE (rule_id)
    REPLACE (CASE WHEN age_of_driver BETWEEN 0 AND 110 THEN age_of_driver END AS age_of_driver)
FROM judged_vehicles
WHERE rule_id IS NULL
