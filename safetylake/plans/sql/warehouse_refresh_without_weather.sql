SELECT table_name,
    CASE WHEN published_run IS NULL THEN 0
        WHEN table_name = 'dim_weather' THEN (
            SELECT count(DISTINCT (weather_conditions_label, road_surface_label, light_conditions_label))
            FROM decode_collisions
        )
        WHEN table_name = 'agg_condition_impact' THEN (
            SELECT count(DISTINCT (factor, if(factor LIKE '%(measured)', 'Unknown', level))) FROM agg_condition_impact
        )
        ELSE row_count END AS row_count,
    CASE WHEN table_name IN ('fact_accident', 'ml_accident_features') THEN 0::BIGINT END AS weather_matched_rows,
    published_run
FROM warehouse_refresh
