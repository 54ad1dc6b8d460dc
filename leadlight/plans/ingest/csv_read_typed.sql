-- Every data line as 37 typed fields.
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
)
SELECT
    c[1] AS prospect_id,
    whole[2] AS lead_number,
    c[3] AS capture_channel,
    c[4] AS referral_source,
    c[5] AS opt_out_email,
    c[6] AS opt_out_call,
    whole[7] AS contacted,
    whole[8] AS total_visits,
    whole[9] AS browse_time,
    listings_per_session,
    c[11] AS last_action,
    c[12] AS country,
    c[13] AS specialization,
    c[14] AS heard_from,
    c[15] AS occupation,
    c[16] AS main_motive,
    c[17] AS seen_search,
    c[18] AS seen_magazine,
    c[19] AS seen_article,
    c[20] AS seen_forum,
    c[21] AS seen_newspaper,
    c[22] AS seen_digital_ad,
    c[23] AS recommended,
    c[24] AS wants_house_updates,
    c[25] AS status_tag,
    c[26] AS lead_quality,
    c[27] AS wants_site_content,
    c[28] AS wants_dm_content,
    c[29] AS lead_profile,
    c[30] AS city,
    c[31] AS activity_index,
    c[32] AS profile_index,
    whole[33] AS activity_score,
    whole[34] AS profile_score,
    c[35] AS pays_by_cheque,
    c[36] AS wants_free_guide,
    c[37] AS final_action
FROM typed
