WITH bodies AS MATERIALIZED (
    SELECT request_id, received_at, is_batch, body::JSON AS body FROM scoring_requests WHERE json_valid(body)
), lists AS (
    SELECT request_id, received_at, CASE WHEN is_batch THEN body -> '$.records[*]' ELSE [body] END AS records
    FROM bodies
)
SELECT request_id, generate_subscripts(records, 1)::INTEGER AS record_no, received_at, unnest(records) AS record
FROM lists
