-- Each region's high-priority rate relative to the best region's.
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
regions AS (
    SELECT sales_region, count(*) AS n, count(*) FILTER (score > 0.7) AS n_high,
        n_high / n AS high_rate, avg(score) AS mean_score
    FROM latest LEFT JOIN current_leads USING (prospect_id) LEFT JOIN cities USING (city)
    GROUP BY sales_region
)
SELECT *,
    CASE WHEN sales_region IS NOT NULL THEN
        high_rate / (SELECT nullif(max(high_rate), 0) FROM regions WHERE sales_region IS NOT NULL)
    END AS impact_ratio
FROM regions
