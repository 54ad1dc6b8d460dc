-- Smoothed KL divergence of the feed from the leads, per feature.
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
)
SELECT feature, n_bins, kl, kl > 0.1 AS drifted FROM divergences
