-- The width and hot slot of every message's one-hot vectors.
WITH labels AS (
    SELECT feature, label, count(*) AS n,
        (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1)::INTEGER
            AS label_index
    FROM leads UNPIVOT (label FOR feature IN (
        capture_channel, referral_source, last_action, final_action, city, country, status_tag
    ))
    WHERE label <> ''
    GROUP BY feature, label
),
arriving AS (
    SELECT DISTINCT message_id, feature, label
    FROM lead_feed UNPIVOT INCLUDE NULLS (label FOR feature IN (
        capture_channel, referral_source, last_action, final_action, city, country, status_tag
    ))
)
SELECT message_id, feature,
    (SELECT count(*) FROM labels AS own WHERE own.feature = arriving.feature)::INTEGER AS width,
    label_index AS hot_slot
FROM arriving LEFT JOIN labels USING (feature, label)
