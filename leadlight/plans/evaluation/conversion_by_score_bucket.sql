-- Contact rate in ten score buckets per model version.
WITH scores AS (
    SELECT DISTINCT * FROM score_log WHERE score BETWEEN 0 AND 1 AND contacted IN (0, 1)
)
SELECT model_version, least(floor(score * 10), 9)::INTEGER AS bucket,
    count(*) AS n,
    count(*) FILTER (contacted = 1) AS n_contacted,
    avg(contacted) AS conversion_rate,
    avg(score) AS mean_score
FROM scores
GROUP BY ALL
