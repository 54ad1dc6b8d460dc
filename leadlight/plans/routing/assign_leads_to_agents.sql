-- Each city's best prospects fill its agents' slots in the order of the agents' ids.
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
),
waiting AS (
    SELECT prospect_id, city, score,
        row_number() OVER (PARTITION BY city ORDER BY score DESC, prospect_id) AS place
    FROM latest LEFT JOIN current_leads USING (prospect_id)
    WHERE score > 0.7
),
slots AS (
    SELECT *, sum(open_slots) OVER (PARTITION BY city ORDER BY agent_id) AS last_slot
    FROM agents
    WHERE available AND open_slots > 0
)
SELECT prospect_id, waiting.city, score, agent_id IS NOT NULL AS assigned, agent_id
FROM waiting
LEFT JOIN slots
    ON waiting.city = slots.city AND place > last_slot - open_slots AND place <= last_slot
