-- The feed's numbers, missing ones replaced by the means of the leads.
WITH means AS (
    SELECT
        (sum(total_visits) FILTER (total_visits >= 0) // count(*) FILTER (total_visits >= 0))::BIGINT
            AS mean_visits,
        (sum(browse_time) // count(browse_time))::BIGINT AS mean_minutes,
        avg(listings_per_session) FILTER (isfinite(listings_per_session)) AS mean_listings
    FROM leads
),
messages AS (
    SELECT DISTINCT message_id,
        CASE WHEN total_visits >= 0 THEN total_visits END AS visits,
        browse_time AS minutes,
        CASE WHEN isfinite(listings_per_session) THEN listings_per_session END AS listings
    FROM lead_feed
)
SELECT message_id,
    coalesce(visits, mean_visits) AS total_visits,
    coalesce(minutes, mean_minutes) AS browse_time,
    coalesce(listings, mean_listings) AS listings_per_session,
    (visits IS NULL)::INT + (minutes IS NULL)::INT + (listings IS NULL)::INT AS n_imputed
FROM messages, means
