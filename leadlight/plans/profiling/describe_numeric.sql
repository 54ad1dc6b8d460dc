-- Summaries of the finite values of the numeric features.
WITH finite AS (
    SELECT feature, x
    FROM leads UNPIVOT (x FOR feature IN (total_visits, browse_time, listings_per_session))
    WHERE isfinite(x)
),
features (feature) AS (VALUES ('total_visits'), ('browse_time'), ('listings_per_session'))
SELECT feature, count(x) AS n, (SELECT count(*) FROM leads) - count(x) AS n_missing,
    avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM features LEFT JOIN finite USING (feature)
GROUP BY feature
