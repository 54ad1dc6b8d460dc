-- The 20 leads loaded last.
SELECT record_id, contacted, total_visits, browse_time, listings_per_session, capture_channel,
    referral_source, last_action, final_action, city, country, status_tag, prospect_id, lead_number
FROM leads
ORDER BY record_id DESC
LIMIT 20
