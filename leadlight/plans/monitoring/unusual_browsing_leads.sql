-- Feed values that are negative or above the leads' 99th percentile.
WITH finite AS (
    SELECT feature, x
    FROM leads UNPIVOT (x FOR feature IN (total_visits, browse_time, listings_per_session))
    WHERE isfinite(x)
),
covered AS (
    SELECT feature, x FROM finite
    QUALIFY 100 * count(*) OVER (PARTITION BY feature ORDER BY x)
        >= 99 * count(*) OVER (PARTITION BY feature)
),
limits AS (SELECT feature, min(x) AS upper_limit FROM covered GROUP BY feature)
SELECT DISTINCT message_id, feature, prospect_id, value, upper_limit,
    CASE WHEN value < 0 THEN 'negative' ELSE 'high' END AS reason
FROM lead_feed UNPIVOT (value FOR feature IN (total_visits, browse_time, listings_per_session))
LEFT JOIN limits USING (feature)
WHERE NOT isnan(value) AND (value < 0 OR value > upper_limit)
