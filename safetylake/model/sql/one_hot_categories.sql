WITH cells AS (
    SELECT collision_index, split, unnest(range(13)) AS category, unnest([
        weekday, police_force, nation, urban_or_rural, first_road_class, road_type, junction_detail,
        junction_control, light_conditions, weather_conditions, road_surface_conditions,
        special_conditions_at_site, carriageway_hazards
    ]) AS level
    FROM split_rows
), slots AS (
    SELECT *, (row_number() OVER (ORDER BY category, level NULLS LAST) - 1)::INTEGER AS slot
    FROM (
        SELECT DISTINCT category, CASE WHEN count(*) >= 30 THEN level END AS level
        FROM cells WHERE split = 'train' GROUP BY cells.category, cells.level
    )
), encoded AS (
    SELECT collision_index,
        list(coalesce(own.level, CASE WHEN pool.slot >= 0 THEN '<infrequent>' END) ORDER BY cells.category) AS levels,
        list(coalesce(own.slot, pool.slot) ORDER BY cells.category) AS row_slots
    FROM cells
    LEFT JOIN slots AS own ON own.category = cells.category AND own.level = cells.level
    LEFT JOIN slots AS pool ON pool.category = cells.category AND pool.level IS NULL
    GROUP BY collision_index
)
SELECT collision_index,
    levels[1] AS weekday, levels[2] AS police_force, levels[3] AS nation, levels[4] AS urban_or_rural,
    levels[5] AS first_road_class, levels[6] AS road_type, levels[7] AS junction_detail,
    levels[8] AS junction_control, levels[9] AS light_conditions, levels[10] AS weather_conditions,
    levels[11] AS road_surface_conditions, levels[12] AS special_conditions_at_site,
    levels[13] AS carriageway_hazards,
    [slot FOR slot IN row_slots IF slot IS NOT NULL] AS hot_slots,
    (SELECT count(*)::INTEGER FROM slots) AS slot_count
FROM encoded
