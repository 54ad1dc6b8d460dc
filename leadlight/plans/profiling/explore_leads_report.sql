-- The five sections of the exports' profile.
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
fields (column_name, i) AS (
    VALUES ('prospect_id', 1), ('lead_number', 2), ('capture_channel', 3), ('referral_source', 4),
        ('contacted', 7), ('total_visits', 8), ('browse_time', 9), ('listings_per_session', 10),
        ('last_action', 11), ('country', 12), ('status_tag', 25), ('city', 30), ('final_action', 37)
),
observed AS (
    SELECT column_name, i, whole[i] AS whole_number,
        CASE WHEN i = 10 THEN listings_per_session ELSE whole[i] END AS number,
        CASE
            WHEN i = 10 THEN listings_per_session::VARCHAR
            WHEN i IN (2, 7, 8, 9) THEN whole[i]::VARCHAR
            ELSE c[i]
        END AS text
    FROM typed, fields
),
summaries AS (
    SELECT column_name, count(number)::DOUBLE AS count,
        if(column_name = 'listings_per_session', avg(number), avg(whole_number)) AS mean,
        stddev_samp(number) AS stddev, min(number) AS min, max(number) AS max
    FROM fields LEFT JOIN (FROM observed WHERE isfinite(number)) USING (column_name, i)
    WHERE i IN (8, 9, 10)
    GROUP BY column_name
)
SELECT 'rows' AS section, NULL::VARCHAR AS column_name, NULL::VARCHAR AS item,
    count(*)::DOUBLE AS figure
FROM typed
UNION ALL
SELECT 'nulls', column_name, NULL, count(observed.i) - count(text)
FROM fields LEFT JOIN observed USING (column_name)
GROUP BY column_name
UNION ALL
SELECT 'counts', column_name, text, count(*)
FROM observed
WHERE i IN (4, 7, 11, 12, 25, 30, 37)
GROUP BY column_name, text
UNION ALL
SELECT 'describe', column_name, item, figure
FROM summaries UNPIVOT INCLUDE NULLS (figure FOR item IN (count, mean, stddev, min, max))
UNION ALL
SELECT 'action_match', NULL, NULL, count(*) FILTER (c[11] = c[37]) FROM typed
