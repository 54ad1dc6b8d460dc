-- Ill-typed cells per file and numeric field.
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
fields (field, i) AS (
    VALUES ('lead_number', 2), ('contacted', 7), ('total_visits', 8), ('browse_time', 9),
        ('listings_per_session', 10), ('activity_score', 33), ('profile_score', 34)
)
SELECT file_name, field,
    count(*) AS n_lines,
    count(c[i]) AS n_present,
    n_present - count(CASE WHEN i = 10 THEN listings_per_session ELSE whole[i] END) AS n_failed,
    n_failed / nullif(n_present, 0) AS failure_rate
FROM typed, fields
GROUP BY file_name, field
