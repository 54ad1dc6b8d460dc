-- Each prospect's activity counters over all events.
SELECT prospect_id,
    count(*) AS n_events,
    count(listing_id) AS n_listing_events,
    coalesce(sum(dwell_seconds) FILTER (dwell_seconds > 0), 0)::BIGINT AS browse_seconds,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    first(activity ORDER BY event_time DESC NULLS LAST, event_id DESC)
        FILTER (activity IS NOT NULL) AS last_action
FROM (SELECT DISTINCT * FROM site_activity WHERE prospect_id IS NOT NULL)
GROUP BY prospect_id
