-- The prospects that each model scored during each canary step.
WITH steps AS (
    SELECT *,
        (SELECT min(started_at) FROM model_releases WHERE started_at > step.started_at) AS ended_at
    FROM model_releases AS step
    WHERE stage = 'canary'
),
served AS (
    SELECT release_id, steps.model_version, traffic_pct, prospect_id,
        score_log.model_version = steps.model_version AS is_new
    FROM steps
    LEFT JOIN score_log
        ON received_at >= started_at AND received_at < coalesce(ended_at, 'infinity')
        AND serving = 'live'
),
arms AS (
    SELECT release_id, model_version, traffic_pct,
        count(DISTINCT prospect_id) AS n_prospects,
        count(DISTINCT prospect_id) FILTER (is_new) AS n_challenger,
        count(DISTINCT prospect_id) FILTER (NOT is_new) AS n_champion
    FROM served
    GROUP BY release_id, model_version, traffic_pct
)
SELECT release_id, model_version, traffic_pct, n_prospects, n_challenger,
    100 * n_challenger / nullif(n_prospects, 0) AS observed_pct,
    n_challenger + n_champion - n_prospects AS n_in_both_arms,
    abs(observed_pct - traffic_pct) <= 5 AS on_plan
FROM arms
