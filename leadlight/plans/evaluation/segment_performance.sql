-- Quality of live scores per channel, source, city and country.
WITH current_leads AS (
    SELECT * FROM leads
    WHERE prospect_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY prospect_id)
),
live AS (
    SELECT DISTINCT score_id, prospect_id, score, contacted
    FROM score_log
    WHERE serving = 'live' AND score BETWEEN 0 AND 1 AND contacted IN (0, 1)
),
scores AS (
    FROM (
        SELECT score, live.contacted, capture_channel, referral_source, city, country
        FROM live JOIN current_leads USING (prospect_id)
    )
    UNPIVOT INCLUDE NULLS (value FOR feature IN (capture_channel, referral_source, city, country))
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY feature, value ORDER BY score)
            + (count(*) OVER (PARTITION BY feature, value, score) - 1) / 2 AS midrank
    FROM scores
)
SELECT feature, value,
    count(*) AS n,
    avg(contacted) AS contact_rate,
    avg(((score > 0.5) = (contacted = 1))::INTEGER) AS accuracy,
    (sum(midrank * contacted) - sum(contacted) * (sum(contacted) + 1) / 2)
        / nullif(sum(contacted) * sum(1 - contacted), 0) AS auc
FROM ranked
GROUP BY feature, value
