-- Each prospect's latest message, or else its current lead.
WITH latest AS (
    SELECT * EXCLUDE (message_id, event_time, arrived_at), message_id
    FROM lead_feed
    WHERE prospect_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prospect_id ORDER BY event_time DESC NULLS LAST, message_id DESC
    ) = 1
),
current_leads AS (
    SELECT * FROM leads
    WHERE prospect_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY prospect_id)
)
SELECT latest.*, CASE WHEN record_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM latest LEFT JOIN current_leads ON latest.prospect_id = current_leads.prospect_id
UNION ALL
SELECT contacted, total_visits, browse_time, listings_per_session, capture_channel,
    referral_source, last_action, final_action, city, country, status_tag, prospect_id, lead_number,
    NULL, 'kept'
FROM current_leads ANTI JOIN latest USING (prospect_id)
