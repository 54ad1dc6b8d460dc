-- How often each action occurs in either column and in both.
SELECT value,
    (SELECT count(*) FROM leads WHERE last_action IS NOT DISTINCT FROM value) AS n_last,
    (SELECT count(*) FROM leads WHERE final_action IS NOT DISTINCT FROM value) AS n_final,
    (SELECT count(*) FROM leads WHERE last_action = value AND final_action = value) AS n_match,
    (SELECT count(*) FILTER (last_action = final_action) / count(*) FROM leads)
        AS overall_match_rate
FROM (SELECT last_action AS value FROM leads UNION SELECT final_action FROM leads)
