-- The working columns of the leads that have a label.
SELECT record_id, contacted, total_visits, browse_time, listings_per_session, capture_channel,
    referral_source, last_action, final_action, city, country, status_tag, prospect_id, lead_number
FROM leads
WHERE contacted IS NOT NULL
