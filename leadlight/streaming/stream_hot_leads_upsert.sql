-- The prospects whose latest live score is high.
WITH latest AS (
    SELECT * FROM score_log
    WHERE serving = 'live' AND score BETWEEN 0 AND 1 AND prospect_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prospect_id ORDER BY received_at DESC, score_id DESC
    ) = 1
)
SELECT prospect_id, score_id, model_version, score, received_at FROM latest WHERE score > 0.7
