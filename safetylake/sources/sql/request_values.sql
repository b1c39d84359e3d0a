WITH cells AS (
    SELECT *, unnest((SELECT list(field) FROM request_fields)) AS field
    FROM request_records
    WHERE json_type(record) = 'OBJECT'
)
SELECT request_id, record_no, received_at, field,
    json_type(record, '$.' || field) AS sent_type,
    record ->> ('$.' || field) AS text,
    CASE WHEN regexp_full_match(trim(text), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
FROM cells
