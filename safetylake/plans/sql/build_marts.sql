WITH totals (table_name, row_count, accidents, casualties) AS (
    SELECT 'agg_accidents_by_hour', count(*), coalesce(sum(accidents), 0), sum(casualties)
    FROM agg_accidents_by_hour
    UNION ALL
    SELECT 'agg_accidents_by_day', count(*), coalesce(sum(accidents), 0), sum(casualties)
    FROM agg_accidents_by_day
    UNION ALL
    SELECT 'agg_accidents_by_road', count(*), coalesce(sum(accidents), 0), sum(casualties)
    FROM agg_accidents_by_road
    UNION ALL
    SELECT 'agg_condition_impact', count(*), coalesce(sum(accidents), 0), sum(casualties)
    FROM agg_condition_impact
    UNION ALL
    SELECT 'mart_location_hotspots', count(*), coalesce(sum(accidents), 0), sum(casualties)
    FROM mart_location_hotspots
    UNION ALL
    SELECT 'agg_vehicle_casualty', count(*), NULL, sum(casualties)
    FROM agg_vehicle_casualty
)
SELECT table_name, row_count, accidents::BIGINT AS accidents, coalesce(casualties, 0)::BIGINT AS casualties
FROM totals
