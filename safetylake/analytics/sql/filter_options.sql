WITH options AS (
    SELECT DISTINCT *
    FROM (SELECT year::VARCHAR AS year, nation, urban_or_rural, police_force FROM collision_features)
    UNPIVOT (option_value FOR filter_name IN (year, nation, urban_or_rural, police_force))
)
SELECT filter_name, option_value, (row_number() OVER (
    PARTITION BY filter_name
    ORDER BY CASE WHEN filter_name = 'year' THEN lpad(option_value, 9, '0') ELSE option_value END
))::INTEGER AS position
FROM options
