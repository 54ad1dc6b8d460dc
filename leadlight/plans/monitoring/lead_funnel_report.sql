-- How far the prospects of each week and channel came, with totals.
WITH captured AS (
    SELECT prospect_id, date_trunc('week', created_at)::DATE AS capture_week, capture_channel
    FROM leads
    WHERE prospect_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prospect_id ORDER BY created_at NULLS LAST, record_id
    ) = 1
),
scored AS (
    SELECT prospect_id, min(received_at) FILTER (score > 0.7) AS hot_at
    FROM score_log
    WHERE serving = 'live' AND score BETWEEN 0 AND 1
    GROUP BY prospect_id
),
contacted AS (
    SELECT prospect_id, min(contacted_at) AS contacted_at FROM agent_contacts GROUP BY prospect_id
)
SELECT
    ['week_channel', 'week', 'channel', 'all'][1 + grouping(capture_week, capture_channel)] AS level,
    capture_week, capture_channel,
    count(*) AS n_prospects,
    count(scored.prospect_id) AS n_scored,
    count(hot_at) AS n_hot,
    count(contacted_at) AS n_contacted,
    count(*) FILTER (contacted_at >= hot_at) AS n_converted,
    median((epoch_us(contacted_at) - epoch_us(hot_at)) / 3.6e9) FILTER (contacted_at >= hot_at)
        AS median_hours
FROM captured
LEFT JOIN scored ON captured.prospect_id = scored.prospect_id
LEFT JOIN contacted ON captured.prospect_id = contacted.prospect_id
GROUP BY CUBE (capture_week, capture_channel)
HAVING count(*) > 0
