-- The four retraining signals and the decision.
WITH sides AS (
    SELECT DISTINCT *, true AS arriving FROM lead_feed
    UNION ALL BY NAME
    SELECT *, false AS arriving FROM leads
),
binned AS (
    SELECT * REPLACE (
        list_sum([(total_visits >= b)::INT FOR b IN [10, 20, 50, 75, 100, 150, 200, 300]])::VARCHAR
            AS total_visits,
        list_sum([(browse_time >= b)::INT FOR b IN [10, 20, 50, 75, 100, 150, 200, 300]])::VARCHAR
            AS browse_time,
        CASE WHEN NOT isnan(listings_per_session) THEN
            list_sum([(listings_per_session >= b)::INT FOR b IN [1, 2, 3, 5, 8]])::VARCHAR
        END AS listings_per_session
    )
    FROM sides
),
bins AS (
    SELECT feature, count(*) FILTER (arriving) AS now, count(*) FILTER (NOT arriving) AS baseline
    FROM binned UNPIVOT INCLUDE NULLS (bin FOR feature IN (
        total_visits, browse_time, listings_per_session,
        capture_channel, referral_source, last_action, final_action, city, country, status_tag
    ))
    GROUP BY feature, bin
),
smoothed AS (
    SELECT feature,
        (now + 1) / (sum(now) OVER own + count(*) OVER own) AS p,
        (baseline + 1) / (sum(baseline) OVER own + count(*) OVER own) AS q
    FROM bins
    WINDOW own AS (PARTITION BY feature)
),
divergences AS (
    SELECT feature, count(*) AS n_bins, sum(p * ln(p / q)) AS kl FROM smoothed GROUP BY feature
),
scores AS (
    SELECT DISTINCT * FROM score_log
    WHERE serving = 'live' AND score BETWEEN 0 AND 1 AND contacted IN (0, 1)
        AND received_at::DATE >= (SELECT max(received_at)::DATE - 6 FROM score_log)
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY serving ORDER BY score)
            + (count(*) OVER (PARTITION BY serving, score) - 1) / 2 AS midrank
    FROM scores
),
recent AS (
    SELECT (sum(midrank * contacted) - sum(contacted) * (sum(contacted) + 1) / 2)
        / nullif(sum(contacted) * sum(1 - contacted), 0) AS auc
    FROM ranked
),
signals AS (
    SELECT 'auc' AS signal, auc AS figure, coalesce(auc < 0.8, false) AS fired FROM recent
    UNION ALL
    SELECT 'drift', max(kl), coalesce(max(kl) > 0.1, false) FROM divergences
    UNION ALL
    SELECT 'new_channels', count(*), count(*) > 0
    FROM (SELECT capture_channel FROM lead_feed EXCEPT SELECT capture_channel FROM leads)
    WHERE capture_channel <> ''
    UNION ALL
    SELECT 'new_cities', count(*), count(*) > 0
    FROM (SELECT city FROM lead_feed EXCEPT SELECT city FROM leads)
    WHERE city <> ''
)
SELECT *, bool_or(fired) OVER () AS retrain FROM signals
