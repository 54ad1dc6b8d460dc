-- Each feature's labels by falling frequency, then one index for everything else.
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
features (feature) AS (
    VALUES ('capture_channel'), ('referral_source'), ('last_action'), ('final_action'), ('city'),
        ('country'), ('status_tag')
)
SELECT feature, label_index, label, n FROM labels
UNION ALL
SELECT feature, count(label)::INTEGER, NULL,
    ((SELECT count(*) FROM leads) - coalesce(sum(n), 0))::BIGINT
FROM features LEFT JOIN labels USING (feature)
GROUP BY feature
