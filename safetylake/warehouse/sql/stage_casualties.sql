WITH trimmed AS (
    SELECT row_id, CASE WHEN COLUMNS(* EXCLUDE (row_id)) NOT IN (
            '', 'NULL', 'null', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
        THEN regexp_replace(COLUMNS(* EXCLUDE (row_id)), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') END
    FROM raw_casualties
), texts AS (
    SELECT row_id, nullif(nullif(nullif(COLUMNS(* EXCLUDE (row_id)), ''), 'NULL'), '-1')
    FROM (
        SELECT row_id,
            collision_index
        FROM trimmed
    )
), numbers AS (
    SELECT row_id, CASE
        WHEN regexp_full_match(COLUMNS(* EXCLUDE (row_id)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(COLUMNS(* EXCLUDE (row_id)) AS DOUBLE))
        THEN try_cast(COLUMNS(* EXCLUDE (row_id)) AS DOUBLE) END
    FROM trimmed
), whole AS (
    SELECT row_id, CASE WHEN COLUMNS(* EXCLUDE (row_id)) % 1 = 0
        THEN try_cast(COLUMNS(* EXCLUDE (row_id)) AS INTEGER) END
    FROM numbers
)
SELECT
    row_id, raw.source_file, texts.collision_index, whole.vehicle_reference, whole.casualty_reference,
    whole.casualty_class, whole.sex_of_casualty, whole.age_of_casualty, whole.age_band_of_casualty,
    whole.casualty_severity, whole.casualty_type
FROM raw_casualties AS raw
JOIN texts USING (row_id)
JOIN numbers USING (row_id)
JOIN whole USING (row_id)
