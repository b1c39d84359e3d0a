WITH well_formed AS (
    SELECT request_id, count(*) AS records
    FROM request_records
    GROUP BY request_id
    HAVING count(*) <= 1000 AND bool_and(json_type(record) IS NOT DISTINCT FROM 'OBJECT')
), faults AS (
    SELECT request_id, list(DISTINCT field ORDER BY field) AS fields
    FROM request_values
    JOIN request_fields USING (field)
    WHERE CASE
        WHEN sent_type IS NULL THEN NOT required
        WHEN kind = 'category' THEN sent_type = 'VARCHAR'
        WHEN kind = 'flag' AND sent_type IN ('VARCHAR', 'BOOLEAN')
            THEN lower(text) IN ('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', 'on', 'off', '0', '1')
        WHEN kind = 'flag' THEN number IN (0, 1)
        WHEN sent_type = 'NULL' THEN NOT required
        ELSE number BETWEEN low AND high AND (kind = 'number' OR number % 1 = 0)
        END IS NOT TRUE
    GROUP BY request_id
)
SELECT request_id,
    CASE WHEN records IS NOT NULL AND fields IS NULL THEN 'ok' ELSE 'invalid_input' END AS status,
    CASE WHEN records IS NULL THEN ['body'] ELSE coalesce(fields, []) END AS bad_fields,
    CASE WHEN status = 'ok' THEN records ELSE 0 END::INTEGER AS accepted_records
FROM scoring_requests
LEFT JOIN well_formed USING (request_id)
LEFT JOIN faults USING (request_id)
