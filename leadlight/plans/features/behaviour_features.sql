-- Behavioural features from each prospect's visits.
WITH tracked AS (
    SELECT DISTINCT * FROM site_activity WHERE prospect_id IS NOT NULL AND event_time IS NOT NULL
),
gaps AS (
    SELECT *, event_time - lag(event_time) OVER timeline > INTERVAL 30 MINUTE AS after_gap
    FROM tracked
    WINDOW timeline AS (PARTITION BY prospect_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER timeline AS visit
    FROM gaps
    WINDOW timeline AS (PARTITION BY prospect_id ORDER BY event_time, event_id)
)
SELECT prospect_id,
    count(DISTINCT visit) AS total_visits,
    (coalesce(sum(dwell_seconds) FILTER (dwell_seconds > 0), 0) // 60)::BIGINT AS browse_time,
    count(DISTINCT (visit, listing_id)) FILTER (listing_id IS NOT NULL) / total_visits
        AS listings_per_session,
    first(activity ORDER BY event_time DESC, event_id DESC) FILTER (activity IS NOT NULL)
        AS last_action
FROM numbered
GROUP BY prospect_id
