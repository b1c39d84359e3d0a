SELECT collision_index, latitude, longitude, severity_label,
    2 * 6371 * asin(sqrt(sin(radians(latitude - 51.5072) / 2) ^ 2
        + cos(radians(51.5072)) * cos(radians(latitude)) * sin(radians(longitude - -0.1276) / 2) ^ 2)) AS distance_km
FROM collision_features
WHERE distance_km <= 2
