-- Frequency and contact rate of every category value.
SELECT feature, value,
    count(*) AS n,
    count(*) / (SELECT count(*) FROM leads) AS share,
    count(*) FILTER (contacted IN (0, 1)) AS n_labelled,
    avg(contacted) FILTER (contacted IN (0, 1)) AS contact_rate
FROM leads UNPIVOT INCLUDE NULLS (value FOR feature IN (
    capture_channel, referral_source, last_action, final_action, city, country, status_tag
))
GROUP BY feature, value
