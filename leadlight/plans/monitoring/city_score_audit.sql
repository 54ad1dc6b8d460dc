-- Each city's weight, contact rate and latest scores.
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
    count(*) AS n_leads,
    count(*) / (SELECT count(*) FROM current_leads) AS lead_share,
    avg(current_leads.contacted) FILTER (current_leads.contacted IN (0, 1)) AS contact_rate,
    count(score) AS n_scored,
    avg(score) AS mean_score,
    median(score) AS median_score,
    avg((score > 0.7)::INTEGER) AS high_rate
FROM current_leads LEFT JOIN latest USING (prospect_id)
GROUP BY city
