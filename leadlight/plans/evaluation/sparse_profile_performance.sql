-- Quality of live scores by how much is known of the prospect.
WITH scores AS (
    SELECT DISTINCT * FROM score_log
    WHERE serving = 'live' AND score BETWEEN 0 AND 1 AND contacted IN (0, 1)
),
current_leads AS (
    SELECT * FROM leads
    WHERE prospect_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY prospect_id)
)
SELECT
    CASE
        WHEN record_id IS NULL THEN 'no_profile'
        WHEN total_visits IS NULL OR total_visits < 0 THEN 'unknown'
        WHEN total_visits IN (0, 1) THEN 'cold'
        ELSE 'established'
    END AS history,
    (total_visits IS NULL)::INT + (browse_time IS NULL)::INT
        + coalesce(isnan(listings_per_session), true)::INT AS n_missing,
    count(*) AS n,
    avg(((score > 0.5) = (scores.contacted = 1))::INTEGER) AS accuracy,
    avg((score - scores.contacted) ** 2) AS brier
FROM scores LEFT JOIN current_leads USING (prospect_id)
GROUP BY ALL
