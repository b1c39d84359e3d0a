SELECT collision_index, coalesce(police_force::VARCHAR, 'Unknown') AS police_force_code, police_force_name, nation,
    coalesce(local_authority_ons_district, 'Unknown') AS local_authority_ons_district,
    urban_rural_label, weather_cell_id
FROM clean_collisions
JOIN decode_collisions USING (collision_index)
JOIN collision_cells USING (collision_index)
