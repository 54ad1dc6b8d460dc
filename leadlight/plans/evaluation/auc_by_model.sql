-- AUC per model version, from the rank sum of the positives.
WITH scores AS (
    SELECT DISTINCT * FROM score_log WHERE score BETWEEN 0 AND 1 AND contacted IN (0, 1)
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_version ORDER BY score)
            + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2 AS midrank
    FROM scores
)
SELECT model_version,
    count(*) FILTER (contacted = 1) AS n_positive,
    count(*) FILTER (contacted = 0) AS n_negative,
    (sum(midrank * contacted) - sum(contacted) * (sum(contacted) + 1) / 2)
        / nullif(sum(contacted) * sum(1 - contacted), 0) AS auc
FROM ranked
GROUP BY model_version
