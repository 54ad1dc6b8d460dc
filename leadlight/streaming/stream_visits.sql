-- The visits of the events that arrived within 24 hours.
WITH tracked AS (
    SELECT DISTINCT * FROM site_activity
    WHERE prospect_id IS NOT NULL AND arrived_at <= event_time + INTERVAL 24 HOUR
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
    min(event_time) AS visit_start,
    max(event_time) AS visit_end,
    count(*) AS n_events,
    count(DISTINCT listing_id) AS n_listings,
    coalesce(sum(dwell_seconds) FILTER (dwell_seconds > 0), 0)::BIGINT AS browse_seconds
FROM numbered
GROUP BY prospect_id, visit
