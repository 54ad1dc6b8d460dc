-- Every message's status and, if it is ok, its typed fields.
WITH parsed AS (
    -- DuckDB's parser also takes NaN, Infinity and trailing commas, which are not JSON.
    SELECT topic_offset,
        CASE
            WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
                regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'
            ) THEN payload
        END AS doc
    FROM topic_messages
),
judged AS (
    SELECT topic_offset, doc,
        CASE
            WHEN doc IS NULL THEN 'unreadable'
            WHEN json_type(doc, '$.listings_per_session')
                NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'mistyped'
            WHEN list_bool_or([
                json_type(doc, path) <> 'NULL' AND (
                    json_type(doc, path) NOT IN ('BIGINT', 'UBIGINT')
                    OR TRY_CAST(json_extract_string(doc, path) AS BIGINT) IS NULL
                )
                FOR path IN ['$.contacted', '$.total_visits', '$.browse_time', '$.lead_number']
            ]) THEN 'mistyped'
            ELSE 'ok'
        END AS status
    FROM parsed
)
SELECT topic_offset, status,
    (ok ->> 'contacted')::BIGINT AS contacted,
    (ok ->> 'total_visits')::BIGINT AS total_visits,
    (ok ->> 'browse_time')::BIGINT AS browse_time,
    (ok ->> 'listings_per_session')::DOUBLE AS listings_per_session,
    ok ->> 'capture_channel' AS capture_channel,
    ok ->> 'referral_source' AS referral_source,
    ok ->> 'last_action' AS last_action,
    ok ->> 'final_action' AS final_action,
    ok ->> 'city' AS city,
    ok ->> 'country' AS country,
    ok ->> 'status_tag' AS status_tag,
    ok ->> 'prospect_id' AS prospect_id,
    (ok ->> 'lead_number')::BIGINT AS lead_number
FROM (SELECT *, CASE WHEN status = 'ok' THEN doc END AS ok FROM judged)
