-- The daily score table, as one load of everything.
SELECT event_time::DATE AS event_day, model_version, serving,
    count(*) AS n_attempts,
    count(DISTINCT prospect_id) AS n_prospects,
    count(*) FILTER (score BETWEEN 0 AND 1) AS n_scored,
    count(*) FILTER (score > 0.7 AND score <= 1) AS n_high,
    avg(score) FILTER (score BETWEEN 0 AND 1) AS mean_score
FROM (SELECT DISTINCT * FROM score_log)
GROUP BY ALL
