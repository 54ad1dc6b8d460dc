-- Category values of the feed that no lead has.
WITH arriving AS (
    FROM (SELECT DISTINCT * FROM lead_feed) UNPIVOT (value FOR feature IN (
        capture_channel, referral_source, last_action, final_action, city, country, status_tag
    ))
),
seen AS (
    SELECT DISTINCT feature, value FROM leads UNPIVOT (value FOR feature IN (
        capture_channel, referral_source, last_action, final_action, city, country, status_tag
    ))
)
SELECT feature, value,
    count(*) AS n_messages,
    count(*) / (SELECT count(DISTINCT message_id) FROM lead_feed) AS share,
    count(DISTINCT prospect_id) AS n_prospects,
    min(arrived_at) AS first_arrived_at
FROM arriving ANTI JOIN seen USING (feature, value)
WHERE value <> ''
GROUP BY feature, value
