SELECT *, CASE
    WHEN collision_index IS NULL OR collision_index NOT IN (SELECT collision_index FROM clean_collisions)
        THEN 'DQ201'
    WHEN row_number() OVER (PARTITION BY collision_index, casualty_reference ORDER BY row_id) > 1 THEN 'DQ202'
    WHEN coalesce(casualty_severity, 0) NOT IN (1, 2, 3) THEN 'DQ203'
    END AS rule_id
FROM stage_casualties
