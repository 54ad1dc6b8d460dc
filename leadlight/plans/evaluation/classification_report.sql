-- Confusion counts and class-weighted rates per model version.
WITH scores AS (
    SELECT DISTINCT * FROM score_log WHERE score BETWEEN 0 AND 1 AND contacted IN (0, 1)
),
confusion AS (
    SELECT model_version, count(*) AS n,
        count(*) FILTER (score > 0.5 AND contacted = 1) AS tp,
        count(*) FILTER (score > 0.5 AND contacted = 0) AS fp,
        count(*) FILTER (score <= 0.5 AND contacted = 0) AS tn,
        count(*) FILTER (score <= 0.5 AND contacted = 1) AS fn
    FROM scores
    GROUP BY model_version
)
SELECT model_version, tp, fp, tn, fn,
    (tp + tn) / n AS accuracy,
    (tp + fn) / n * coalesce(tp / nullif(tp + fp, 0), 0)
        + (tn + fp) / n * coalesce(tn / nullif(tn + fn, 0), 0) AS weighted_precision,
    (tp + fn) / n * coalesce(tp / nullif(tp + fn, 0), 0)
        + (tn + fp) / n * coalesce(tn / nullif(tn + fp, 0), 0) AS weighted_recall
FROM confusion
