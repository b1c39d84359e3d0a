WITH members AS (
    SELECT DISTINCT
        first_road_class_label, road_type_label, speed_limit_label, junction_detail_label,
        junction_control_label
    FROM decode_collisions
)
SELECT (row_number() OVER (ORDER BY members))::INTEGER AS road_key, * FROM members
