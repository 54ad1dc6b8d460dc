-- Null rates of the working columns in the leads and in the feed.
WITH filled AS (
    SELECT 'leads' AS source, count(*) AS n_rows, count(COLUMNS(*)) FROM leads
    UNION ALL BY NAME
    SELECT 'lead_feed' AS source, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT DISTINCT * FROM lead_feed)
)
SELECT source, column_name, n_rows, n_rows - n_filled AS n_null,
    n_null / nullif(n_rows, 0) AS null_rate
FROM filled UNPIVOT (n_filled FOR column_name IN (
    contacted, total_visits, browse_time, listings_per_session, capture_channel,
    referral_source, last_action, final_action, city, country, status_tag, prospect_id, lead_number
))
