WITH runs AS (
    SELECT unnest(['run1', 'run2']) AS run_id, unnest([1e0, 1e-2]) AS max_reject_rate, * FROM collision_gate
)
SELECT *, reject_rate <= max_reject_rate AS gate_passed,
    (SELECT count(*) FROM rejected_records) AS logged_hits,
    if(gate_passed, 'verify_load', 'validate_and_clean') AS last_step,
    if(gate_passed, run_id, 'run1') AS published_run
FROM runs
