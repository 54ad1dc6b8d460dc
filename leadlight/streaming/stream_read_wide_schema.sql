-- The feed's working columns among the 37 fields, the other fields null.
SELECT * EXCLUDE (record_id, created_at) FROM leads WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (message_id, event_time, arrived_at) FROM lead_feed
