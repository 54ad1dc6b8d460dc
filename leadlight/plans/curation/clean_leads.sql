-- Missing tags and sources named; geography and last_action dropped.
SELECT record_id, contacted, total_visits, browse_time, listings_per_session, capture_channel,
    coalesce(referral_source, 'Unknown') AS referral_source,
    final_action,
    coalesce(status_tag, 'No Status') AS status_tag,
    prospect_id, lead_number
FROM leads
