WITH members AS (
    SELECT DISTINCT
        police_force_code, police_force_name, nation, local_authority_ons_district, urban_rural_label,
        weather_cell_id
    FROM collision_locations
)
SELECT (row_number() OVER (ORDER BY members))::INTEGER AS location_key, * FROM members
