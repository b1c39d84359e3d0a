WITH sizes (table_name, row_count) AS (
    SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL
    SELECT 'dim_time', count(*) FROM dim_time
    UNION ALL
    SELECT 'dim_location', count(*) FROM dim_location
    UNION ALL
    SELECT 'dim_road', count(*) FROM dim_road
    UNION ALL
    SELECT 'dim_weather', count(*) FROM dim_weather
    UNION ALL
    SELECT 'dim_severity', count(*) FROM dim_severity
    UNION ALL
    SELECT 'fact_accident', count(*) FROM fact_accident
    UNION ALL
    SELECT 'fact_vehicle', count(*) FROM fact_vehicle
    UNION ALL
    SELECT 'fact_casualty', count(*) FROM fact_casualty
    UNION ALL
    SELECT 'ml_accident_features', count(*) FROM ml_accident_features
)
SELECT *, (SELECT coalesce(avg(weather_matched::INTEGER), 0) FROM fact_accident) AS weather_match_rate FROM sizes
