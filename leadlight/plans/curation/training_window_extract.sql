-- The labelled leads of the last 30 calendar days.
SELECT record_id, contacted, total_visits, browse_time, listings_per_session, capture_channel,
    referral_source, last_action, final_action, city, country, status_tag, prospect_id, lead_number,
    created_at::DATE AS created_day
FROM leads
WHERE contacted IS NOT NULL AND created_at::DATE >= (SELECT max(created_at)::DATE - 29 FROM leads)
