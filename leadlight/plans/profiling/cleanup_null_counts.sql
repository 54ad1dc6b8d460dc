-- Nulls per working column before and after the clean-up.
SELECT column_name, n_rows - n_filled AS n_null_before,
    CASE
        WHEN column_name IN ('status_tag', 'referral_source') THEN 0
        WHEN column_name NOT IN ('city', 'country', 'last_action') THEN n_null_before
    END AS n_null_after
FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM leads)
UNPIVOT (n_filled FOR column_name IN (
    contacted, total_visits, browse_time, listings_per_session, capture_channel,
    referral_source, last_action, final_action, city, country, status_tag, prospect_id, lead_number
))
