-- Daily null rates of the feed and its smoothed KL divergence from the leads.
WITH messages AS (
    SELECT DISTINCT message_id, event_time::DATE AS event_day, total_visits, browse_time
    FROM lead_feed
    WHERE event_time IS NOT NULL
),
sides AS (
    SELECT event_day, true AS arriving, total_visits, browse_time FROM messages
    UNION ALL
    SELECT event_day, false, total_visits, browse_time
    FROM leads, (SELECT DISTINCT event_day FROM messages)
),
bins AS (
    SELECT event_day, feature,
        list_sum([(x >= b)::INT FOR b IN [10, 20, 50, 75, 100, 150, 200, 300]]) AS bin,
        count(*) FILTER (arriving) AS today,
        count(*) FILTER (NOT arriving) AS baseline
    FROM sides UNPIVOT INCLUDE NULLS (x FOR feature IN (total_visits, browse_time))
    GROUP BY ALL
),
smoothed AS (
    SELECT *,
        (today + 1) / (sum(today) OVER daily + count(*) OVER daily) AS p,
        (baseline + 1) / (sum(baseline) OVER daily + count(*) OVER daily) AS q
    FROM bins
    WINDOW daily AS (PARTITION BY event_day, feature)
)
SELECT event_day, feature,
    sum(today)::BIGINT AS n,
    coalesce(sum(today) FILTER (bin IS NULL), 0) / n AS null_rate,
    sum(p * ln(p / q)) AS kl,
    kl > 0.1 AS alert
FROM smoothed
GROUP BY event_day, feature
