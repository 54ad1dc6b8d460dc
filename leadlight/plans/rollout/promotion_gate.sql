-- The decision on each candidate, from the AUC of its shadow scores.
WITH scores AS (
    SELECT DISTINCT * FROM score_log
    WHERE serving = 'shadow' AND score BETWEEN 0 AND 1 AND contacted IN (0, 1)
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_version ORDER BY score)
            + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2 AS midrank
    FROM scores
)
SELECT model_version,
    count(contacted) AS n,
    (sum(midrank * contacted) - sum(contacted) * (sum(contacted) + 1) / 2)
        / nullif(sum(contacted) * sum(1 - contacted), 0) AS auc,
    CASE WHEN auc > 0.85 THEN 'deploy' WHEN auc < 0.8 THEN 'retrain' ELSE 'keep_current' END
        AS decision
FROM (SELECT DISTINCT model_version FROM model_releases WHERE stage = 'shadow')
LEFT JOIN ranked USING (model_version)
GROUP BY model_version
