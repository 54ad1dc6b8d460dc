-- Every score tried against every cut-off.
WITH scores AS (
    SELECT DISTINCT * FROM score_log WHERE score BETWEEN 0 AND 1 AND contacted IN (0, 1)
)
SELECT model_version, threshold_pct,
    count(*) FILTER (score > threshold_pct / 100) AS n_flagged,
    count(*) FILTER (score > threshold_pct / 100 AND contacted = 1) AS tp,
    tp / nullif(n_flagged, 0) AS flagged_precision,
    tp / nullif(count(*) FILTER (contacted = 1), 0) AS recall,
    (n_flagged - tp) / nullif(count(*) FILTER (contacted = 0), 0) AS false_positive_rate
FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM scores)
GROUP BY model_version, threshold_pct
