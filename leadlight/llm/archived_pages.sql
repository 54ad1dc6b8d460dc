WITH hashed AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), grouped AS (
    SELECT *,
           min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
           payload_bytes >= 100 AND first_id IS DISTINCT FROM page_id AS revisits
    FROM hashed
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_id END AS refers_to
FROM grouped
