-- A two-proportion z-test at each canary step.
WITH steps AS (
    SELECT *,
        (SELECT min(started_at) FROM model_releases WHERE started_at > step.started_at) AS ended_at
    FROM model_releases AS step
    WHERE stage = 'canary'
),
outcomes AS (
    SELECT release_id, steps.model_version, prospect_id, contacted,
        score_log.model_version = steps.model_version AS is_new
    FROM steps
    LEFT JOIN score_log
        ON received_at >= started_at AND received_at < coalesce(ended_at, 'infinity')
        AND serving = 'live' AND score > 0.7 AND score <= 1 AND contacted IN (0, 1)
),
arms AS (
    SELECT release_id, model_version,
        count(DISTINCT prospect_id) FILTER (is_new) AS n_new,
        count(DISTINCT prospect_id) FILTER (is_new AND contacted = 1) AS won_new,
        count(DISTINCT prospect_id) FILTER (NOT is_new) AS n_old,
        count(DISTINCT prospect_id) FILTER (NOT is_new AND contacted = 1) AS won_old,
        (won_new + won_old) / nullif(n_new + n_old, 0) AS pooled
    FROM outcomes
    GROUP BY release_id, model_version
)
SELECT release_id, model_version,
    n_new AS challenger_n, won_new / nullif(n_new, 0) AS challenger_rate,
    n_old AS champion_n, won_old / nullif(n_old, 0) AS champion_rate,
    CASE WHEN n_new > 0 AND n_old > 0 AND pooled > 0 AND pooled < 1 THEN
        (challenger_rate - champion_rate) / sqrt(pooled * (1 - pooled) * (1 / n_new + 1 / n_old))
    END AS z,
    CASE WHEN z IS NULL THEN 'undecided' WHEN z < -1.96 THEN 'rollback' ELSE 'continue' END
        AS decision
FROM arms
