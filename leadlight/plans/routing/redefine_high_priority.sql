-- Each prospect's priority under the lowest cut-off that reaches a precision of 88%.
WITH evidence AS (
    SELECT DISTINCT score_id, score, contacted FROM score_log
    WHERE serving = 'live' AND score BETWEEN 0 AND 1 AND contacted IN (0, 1)
),
precise AS (
    SELECT pct FROM range(100) AS cutoffs(pct) JOIN evidence ON score > pct / 100
    GROUP BY pct
    HAVING 100 * sum(contacted) >= 88 * count(*)
),
latest AS (
    SELECT *, (SELECT coalesce(min(pct), 70)::INTEGER FROM precise) AS threshold_pct
    FROM score_log
    WHERE serving = 'live' AND score BETWEEN 0 AND 1 AND prospect_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prospect_id ORDER BY received_at DESC, score_id DESC
    ) = 1
)
SELECT prospect_id, score_id, score, threshold_pct,
    if(score > 0.7, 'high', 'regular') AS old_priority,
    if(score > threshold_pct / 100, 'high', 'regular') AS new_priority,
    CASE new_priority WHEN old_priority THEN 'unchanged' WHEN 'high' THEN 'promoted'
        ELSE 'demoted' END AS movement
FROM latest
