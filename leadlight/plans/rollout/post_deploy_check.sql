-- Conversion of hot leads in the 24 hours before and after each full deployment.
WITH hot AS (
    SELECT DISTINCT score_id, received_at, contacted
    FROM score_log
    WHERE serving = 'live' AND score > 0.7 AND score <= 1 AND contacted IN (0, 1)
),
spans AS (
    SELECT release_id, model_version,
        count(*) FILTER (received_at < started_at) AS n_before,
        sum(contacted) FILTER (received_at < started_at) AS won_before,
        count(*) FILTER (received_at >= started_at) AS n_after,
        sum(contacted) FILTER (received_at >= started_at) AS won_after
    FROM model_releases
    LEFT JOIN hot
        ON received_at >= started_at - INTERVAL 24 HOUR
        AND received_at < started_at + INTERVAL 24 HOUR
    WHERE stage = 'full'
    GROUP BY ALL
)
SELECT release_id, model_version,
    n_before, won_before / n_before AS rate_before,
    n_after, won_after / n_after AS rate_after,
    CASE
        WHEN n_before = 0 OR n_after = 0 THEN 'undecided'
        WHEN 10 * won_after * n_before < 9 * won_before * n_after THEN 'rollback'
        ELSE 'complete'
    END AS decision
FROM spans
