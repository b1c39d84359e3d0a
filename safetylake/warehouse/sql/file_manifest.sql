SELECT file_path, run_id, file_name,
    greatest(len(string_split(content, chr(10))) - ends_with(content, chr(10))::INTEGER - 1, 0) AS row_count,
    strlen(content) AS bytes,
    sha256(content) AS sha256
FROM landed_files
