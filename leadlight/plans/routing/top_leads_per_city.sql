-- The ten best callable high-priority prospects of each listed city.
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
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY score DESC, prospect_id))::INTEGER AS place,
    prospect_id, lead_number, score
FROM latest JOIN current_leads USING (prospect_id)
WHERE score > 0.7
    AND city IN (SELECT city FROM cities)
    AND lower(trim(opt_out_call, ' ')) IS DISTINCT FROM 'yes'
QUALIFY place <= 10
