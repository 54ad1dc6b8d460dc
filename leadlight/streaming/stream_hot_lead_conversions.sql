-- Each high live score with the first contact of the following 24 hours.
SELECT score_id, score_log.prospect_id, received_at,
    min(contacted_at) AS first_contact_at,
    min(contacted_at) IS NOT NULL AS converted
FROM score_log
LEFT JOIN agent_contacts
    ON score_log.prospect_id = agent_contacts.prospect_id
    AND contacted_at BETWEEN received_at AND received_at + INTERVAL 24 HOUR
WHERE serving = 'live' AND score > 0.7 AND score <= 1
GROUP BY ALL
