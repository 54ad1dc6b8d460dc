-- The 20 most frequent cities keep their rank; all others share index 20.
WITH kept AS (
    SELECT city AS kept_city, row_number() OVER (ORDER BY count(*) DESC, city) - 1 AS city_rank
    FROM leads
    WHERE city <> ''
    GROUP BY city
    QUALIFY city_rank < 20
)
SELECT DISTINCT message_id, kept_city,
    CASE WHEN city <> '' THEN coalesce(city_rank, 20) END::INTEGER AS city_index
FROM lead_feed LEFT JOIN kept ON city = kept_city
