SELECT collision_index, severity - 1 AS label,
    count(*) OVER () / (count(DISTINCT severity) OVER () * count(*) OVER (PARTITION BY severity)) AS weight
FROM train_rows
