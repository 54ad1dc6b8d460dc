-- The activity that had arrived by each live attempt.
SELECT score_id,
    count(event_id) AS n_events,
    coalesce(sum(dwell_seconds) FILTER (dwell_seconds > 0), 0)::BIGINT AS browse_seconds,
    arg_max(activity, (coalesce(known.event_time, '-infinity'), event_id)) AS last_action
FROM (SELECT DISTINCT * FROM score_log WHERE serving = 'live') AS attempts
LEFT JOIN (SELECT DISTINCT * FROM site_activity) AS known
    ON attempts.prospect_id = known.prospect_id AND arrived_at <= received_at
GROUP BY score_id
