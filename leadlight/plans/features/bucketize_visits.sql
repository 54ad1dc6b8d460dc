-- Each lead's imputed visits and their bucket.
WITH imputed AS (
    SELECT record_id,
        CASE WHEN total_visits >= 0 THEN total_visits ELSE (
            SELECT (sum(total_visits) // count(*))::BIGINT FROM leads WHERE total_visits >= 0
        ) END AS visits
    FROM leads
)
SELECT record_id, visits,
    list_sum([(visits >= b)::INT FOR b IN [10, 20, 50, 75, 100, 150, 200, 300]])::INT AS bucket
FROM imputed
