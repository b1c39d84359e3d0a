SELECT * FROM (VALUES (1, 'Fatal', true, 1), (2, 'Serious', true, 2), (3, 'Slight', false, 3))
    AS severities (severity_key, severity_label, is_ksi, severity_rank)
