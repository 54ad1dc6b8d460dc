-- How the hot leads at each day's end differ from those of the day before.
WITH day_ends AS (
    SELECT received_at::DATE AS sync_day, prospect_id, score_id, score
    FROM score_log
    WHERE serving = 'live' AND score BETWEEN 0 AND 1 AND prospect_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prospect_id, sync_day ORDER BY received_at DESC, score_id DESC
    ) = 1
),
compared AS (
    SELECT *, lag(score, 1, 0) OVER (PARTITION BY prospect_id ORDER BY sync_day) AS earlier
    FROM day_ends
)
SELECT sync_day, prospect_id,
    CASE WHEN earlier <= 0.7 THEN 'insert' WHEN score <= 0.7 THEN 'delete' ELSE 'update' END
        AS operation,
    score_id, score, CASE WHEN earlier > 0.7 THEN earlier END AS previous_score
FROM compared
WHERE score <> earlier AND greatest(score, earlier) > 0.7
