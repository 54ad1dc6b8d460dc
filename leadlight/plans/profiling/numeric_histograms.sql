-- Twenty equal-width bins per numeric feature.
WITH finite AS (
    SELECT feature, x
    FROM leads UNPIVOT (x FOR feature IN (total_visits, browse_time, listings_per_session))
    WHERE isfinite(x)
),
ranges AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM finite GROUP BY feature),
binned AS (
    SELECT feature, x,
        CASE WHEN hi = lo THEN 0 ELSE least(floor((20 * (x - lo)) / (hi - lo)), 19) END AS bin
    FROM finite JOIN ranges USING (feature)
)
SELECT feature, bin::INTEGER AS bin,
    lo + bin * (hi - lo) / 20 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 20 AS upper_edge,
    count(x) AS n
FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) LEFT JOIN binned USING (feature, bin)
GROUP BY ALL
