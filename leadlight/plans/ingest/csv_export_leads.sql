-- The working columns unchanged, except that empty text turns null.
SELECT record_id, contacted, total_visits, browse_time, listings_per_session,
    nullif(capture_channel, '') AS capture_channel,
    nullif(referral_source, '') AS referral_source,
    nullif(last_action, '') AS last_action,
    nullif(final_action, '') AS final_action,
    nullif(city, '') AS city,
    nullif(country, '') AS country,
    nullif(status_tag, '') AS status_tag,
    nullif(prospect_id, '') AS prospect_id,
    lead_number
FROM leads
