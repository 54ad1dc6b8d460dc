-- The non-zero slots of every message's feature vector.
WITH means AS (
    SELECT
        (sum(total_visits) FILTER (total_visits >= 0) // count(*) FILTER (total_visits >= 0))::BIGINT
            AS mean_visits,
        (sum(browse_time) // count(browse_time))::BIGINT AS mean_minutes,
        avg(listings_per_session) FILTER (isfinite(listings_per_session)) AS mean_listings
    FROM leads
),
messages AS (SELECT DISTINCT * FROM lead_feed),
blocks (feature, block) AS (
    VALUES ('capture_channel', 1), ('referral_source', 2), ('last_action', 3), ('city', 4),
        ('country', 5), ('status_tag', 6)
),
layout AS (
    SELECT feature, label, 2 + row_number() OVER (ORDER BY block, count(*) DESC, label) AS slot
    FROM leads UNPIVOT (label FOR feature IN (
        capture_channel, referral_source, last_action, city, country, status_tag
    ))
    JOIN blocks USING (feature)
    WHERE label <> ''
    GROUP BY feature, block, label
),
imputed AS (
    SELECT message_id,
        CASE WHEN total_visits >= 0 THEN total_visits ELSE mean_visits END AS visits,
        coalesce(browse_time, mean_minutes) AS minutes,
        if(isfinite(listings_per_session), listings_per_session, mean_listings) AS listings
    FROM messages, means
),
entries AS (
    SELECT message_id, unnest([0, 1, 2]) AS slot,
        unnest([
            len([b FOR b IN [10, 20, 50, 75, 100, 150, 200, 300] IF b <= visits]), minutes, listings
        ]) AS value
    FROM imputed
    UNION ALL
    SELECT message_id, slot, 1
    FROM messages UNPIVOT (label FOR feature IN (
        capture_channel, referral_source, last_action, city, country, status_tag
    ))
    JOIN layout USING (feature, label)
)
SELECT message_id,
    (SELECT 3 + count(*) FROM layout)::INTEGER AS width,
    coalesce(list(slot::INTEGER ORDER BY slot) FILTER (value <> 0), []) AS slots,
    coalesce(list(value ORDER BY slot) FILTER (value <> 0), []) AS slot_values
FROM entries
GROUP BY message_id
