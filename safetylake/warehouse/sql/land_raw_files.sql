SELECT m.file_name, m.run_id AS source_run_id, 'CACHED' AS status, row_count, bytes, sha256
FROM file_manifest AS m
JOIN landed_files USING (file_path)
WHERE ends_with(m.file_name, '.csv')
QUALIFY row_number() OVER (PARTITION BY m.file_name ORDER BY modified_at DESC, file_path DESC) = 1
