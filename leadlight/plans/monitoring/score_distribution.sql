-- Daily distribution of each version's scores.
SELECT received_at::DATE AS score_day, model_version,
    count(*) AS n,
    avg(score) AS mean_score,
    stddev_samp(score) AS stddev_score,
    quantile_cont(score, 0.05) AS p05,
    quantile_cont(score, 0.25) AS p25,
    quantile_cont(score, 0.5) AS p50,
    quantile_cont(score, 0.75) AS p75,
    quantile_cont(score, 0.95) AS p95
FROM (SELECT DISTINCT * FROM score_log WHERE score BETWEEN 0 AND 1)
GROUP BY ALL
