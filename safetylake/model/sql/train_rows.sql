SELECT * FROM collision_features WHERE collision_datetime < '2024-07-01'
