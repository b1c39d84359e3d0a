SELECT (row_number() OVER (ORDER BY collisions DESC, lat_step, lon_step))::INTEGER AS position, *
FROM hotspot_map_cells
QUALIFY position <= 15
