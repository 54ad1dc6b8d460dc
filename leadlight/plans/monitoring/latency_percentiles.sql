-- Daily latency percentiles of each version's successful attempts.
WITH timed AS (
    SELECT DISTINCT *, (epoch_us(scored_at) - epoch_us(received_at)) / 1000 AS ms
    FROM score_log
    WHERE error_code IS NULL AND scored_at >= received_at
)
SELECT received_at::DATE AS score_day, model_version,
    count(*) AS n,
    quantile_cont(ms, 0.5) AS p50_ms,
    quantile_cont(ms, 0.95) AS p95_ms,
    quantile_cont(ms, 0.99) AS p99_ms,
    max(ms) AS max_ms
FROM timed
GROUP BY ALL
