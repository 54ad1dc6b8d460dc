-- The verdict on every data line.
WITH padded AS (
    SELECT line_id, file_name,
        regexp_extract_all(line || ',', '([ \t]*"[^"]*"[ \t]*|[^,]*),', 1) AS raw
    FROM lead_csv_lines
    WHERE line_no <> 1 AND regexp_matches(line, '\S')
),
cells AS (
    SELECT line_id, file_name,
        [nullif(regexp_replace(trim(x, E' \t'), '^"(.*)"$', '\1'), '') FOR x IN raw] AS c
    FROM padded
),
typed AS (
    SELECT *,
        [if(regexp_full_match(x, '[+-]?\d+'), TRY_CAST(x AS BIGINT), NULL) FOR x IN c] AS whole,
        CASE WHEN regexp_full_match(c[10], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') THEN
            TRY_CAST(c[10] AS DOUBLE)
        END AS listings_per_session
    FROM cells
),
checked AS (
    SELECT line_id, len(c)::INTEGER AS n_cells,
        CASE
            WHEN len(c) <> 37 THEN NULL
            WHEN c[2] IS NOT NULL AND whole[2] IS NULL THEN 'lead_number'
            WHEN c[7] IS NOT NULL AND whole[7] IS NULL THEN 'contacted'
            WHEN c[8] IS NOT NULL AND whole[8] IS NULL THEN 'total_visits'
            WHEN c[9] IS NOT NULL AND whole[9] IS NULL THEN 'browse_time'
            WHEN c[10] IS NOT NULL AND listings_per_session IS NULL THEN 'listings_per_session'
            WHEN c[33] IS NOT NULL AND whole[33] IS NULL THEN 'activity_score'
            WHEN c[34] IS NOT NULL AND whole[34] IS NULL THEN 'profile_score'
        END AS bad_field
    FROM typed
)
SELECT line_id, n_cells,
    CASE
        WHEN n_cells < 37 THEN 'too_few_cells'
        WHEN n_cells > 37 THEN 'too_many_cells'
        WHEN bad_field IS NOT NULL THEN 'bad_value'
        ELSE 'ok'
    END AS status,
    bad_field
FROM checked
