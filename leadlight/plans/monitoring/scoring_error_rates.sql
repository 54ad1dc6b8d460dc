-- Daily failures of live scoring, by the day on which each request began.
WITH attempts AS (
    SELECT request_id, error_code,
        (min(received_at) OVER request)::DATE AS request_day,
        bool_or(error_code IS NULL) OVER request AS any_success
    FROM (SELECT DISTINCT * FROM score_log WHERE serving = 'live')
    WINDOW request AS (PARTITION BY request_id)
)
SELECT request_day,
    count(DISTINCT request_id) AS n_requests,
    count(*) AS n_attempts,
    count(error_code) AS n_failed,
    count(error_code) / count(*) AS error_rate,
    count(DISTINCT request_id) FILTER (error_code IS NOT NULL AND any_success) AS n_recovered,
    count(DISTINCT request_id) FILTER (NOT any_success) AS n_lost
FROM attempts
GROUP BY request_day
