SELECT *, CASE WHEN collision_datetime < '2024-07-01' THEN 'train'
    WHEN collision_datetime < '2024-10-01' THEN 'valid' ELSE 'test' END AS split
FROM collision_features
