-- Each lead's label after counting contacts made at or after its creation.
WITH matched AS (
    SELECT record_id, contacted AS old_label, min(contacted_at) AS first_contact_at
    FROM leads
    LEFT JOIN agent_contacts
        ON leads.prospect_id = agent_contacts.prospect_id AND contacted_at >= created_at
    GROUP BY record_id, contacted
)
SELECT record_id,
    CASE WHEN first_contact_at IS NULL THEN old_label ELSE 1 END AS contacted,
    first_contact_at,
    first_contact_at IS NOT NULL AND old_label IS DISTINCT FROM 1 AS changed
FROM matched
