-- Predicted and actual contact rates of live scores, week by week.
WITH scores AS (
    SELECT DISTINCT * FROM score_log
    WHERE serving = 'live' AND score BETWEEN 0 AND 1 AND contacted IN (0, 1)
)
SELECT date_trunc('week', received_at)::DATE AS week_start,
    count(*) AS n,
    avg(score) AS predicted_rate,
    avg(contacted) AS actual_rate,
    count(*) FILTER (score > 0.7) AS n_high,
    avg(contacted) FILTER (score > 0.7) AS high_conversion_rate
FROM scores
GROUP BY ALL
