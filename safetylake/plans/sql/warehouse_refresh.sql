WITH built AS (
    SELECT table_name, row_count FROM build_star_schema
    UNION ALL
    SELECT table_name, row_count FROM build_marts
), gated AS (
    SELECT *, (SELECT reject_rate <= 0.05 FROM collision_gate) AS passed FROM built
)
SELECT table_name, if(passed, row_count, 0) AS row_count, if(passed, 'run1', NULL) AS published_run FROM gated
