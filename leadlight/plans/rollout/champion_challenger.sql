-- The live and the shadow decision on the same requests.
WITH latest AS (
    SELECT *, CASE WHEN score > 0.7 THEN 'high' ELSE 'regular' END AS priority
    FROM score_log
    WHERE score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY request_id, serving ORDER BY received_at DESC, score_id DESC
    ) = 1
)
SELECT champion.model_version AS champion_version,
    challenger.model_version AS challenger_version,
    champion.priority AS champion_priority,
    challenger.priority AS challenger_priority,
    count(*) AS n_requests,
    count(*) FILTER (champion.contacted IN (0, 1)) AS n_labelled,
    count(*) FILTER (champion.contacted = 1) AS n_contacted,
    avg(abs(champion.score - challenger.score)) AS mean_abs_gap
FROM latest AS champion JOIN latest AS challenger USING (request_id)
WHERE champion.serving = 'live' AND challenger.serving = 'shadow'
GROUP BY ALL
