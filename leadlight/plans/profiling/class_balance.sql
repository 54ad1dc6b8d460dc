-- Label shares overall and by month.
WITH periods AS (
    SELECT 'all' AS period, contacted FROM leads
    UNION ALL
    SELECT coalesce(strftime(created_at, '%Y-%m'), 'unknown'), contacted FROM leads
)
SELECT period, contacted, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY period) AS share
FROM periods
GROUP BY period, contacted
