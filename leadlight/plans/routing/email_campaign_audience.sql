-- Hot leads who allow e-mail and appear in no agent contact.
WITH latest AS (
    SELECT * FROM score_log
    WHERE serving = 'live' AND score BETWEEN 0 AND 1 AND prospect_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prospect_id ORDER BY received_at DESC, score_id DESC
    ) = 1
),
current_leads AS (
    SELECT * FROM leads
    WHERE prospect_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY prospect_id)
)
SELECT prospect_id, lead_number, city, score
FROM latest
JOIN current_leads USING (prospect_id)
ANTI JOIN agent_contacts USING (prospect_id)
WHERE score > 0.7 AND lower(trim(opt_out_email, ' ')) IS DISTINCT FROM 'yes'
