-- Box-plot statistics of browsing time per label.
WITH boxed AS (
    SELECT contacted, browse_time,
        quantile_cont(browse_time::DOUBLE, 0.25) OVER label AS q1,
        quantile_cont(browse_time::DOUBLE, 0.5) OVER label AS median,
        quantile_cont(browse_time::DOUBLE, 0.75) OVER label AS q3,
        browse_time BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM leads
    WHERE browse_time IS NOT NULL
    WINDOW label AS (PARTITION BY contacted)
)
SELECT contacted, count(*) AS n, min(browse_time) AS min_value, q1, median, q3,
    max(browse_time) AS max_value,
    min(browse_time) FILTER (inside) AS whisker_low,
    max(browse_time) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
GROUP BY ALL
