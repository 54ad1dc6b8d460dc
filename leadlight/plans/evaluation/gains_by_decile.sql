-- Cumulative gain and lift of the prospects' latest scores.
WITH latest AS (
    SELECT * FROM score_log
    WHERE serving = 'live' AND score BETWEEN 0 AND 1 AND prospect_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prospect_id ORDER BY received_at DESC, score_id DESC
    ) = 1
),
placed AS (
    SELECT score, contacted,
        1 + 10 * (row_number() OVER (ORDER BY score DESC, score_id) - 1) // count(*) OVER ()
            AS decile
    FROM latest
    WHERE contacted IN (0, 1)
),
deciles AS (
    SELECT decile::INTEGER AS decile, count(*) AS n, sum(contacted)::BIGINT AS n_contacted,
        min(score) AS min_score
    FROM placed
    GROUP BY ALL
)
SELECT *,
    sum(n_contacted) OVER (ORDER BY decile) / nullif(sum(n_contacted) OVER (), 0)
        AS cumulative_gain,
    (n_contacted / n) / nullif(sum(n_contacted) OVER () / sum(n) OVER (), 0) AS lift
FROM deciles
