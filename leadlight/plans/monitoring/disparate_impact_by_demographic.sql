-- Each demographic group's high-priority rate relative to the best sizeable group's.
WITH latest AS (
    SELECT * FROM score_log
    WHERE serving = 'live' AND score BETWEEN 0 AND 1 AND prospect_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prospect_id ORDER BY received_at DESC, score_id DESC
    ) = 1
),
current_leads AS (
    SELECT * FROM leads
    QUALIFY record_id = max(record_id) OVER (PARTITION BY prospect_id)
),
members AS (
    SELECT unnest(['country', 'occupation', 'specialization', 'lead_profile']) AS feature,
        unnest([country, occupation, specialization, lead_profile]) AS value, score
    FROM latest JOIN current_leads USING (prospect_id)
),
rates AS (
    SELECT feature, value, count(*) AS n, count(*) FILTER (score > 0.7) AS n_high,
        n_high / n AS high_rate, avg(score) AS mean_score,
        CASE WHEN value IS NOT NULL AND n >= 30 THEN high_rate END AS compared
    FROM members
    GROUP BY feature, value
),
ratios AS (
    SELECT * EXCLUDE (compared),
        compared / nullif(max(compared) OVER (PARTITION BY feature), 0) AS impact_ratio
    FROM rates
)
SELECT *, coalesce(impact_ratio < 0.8, false) AS adverse
FROM ratios
