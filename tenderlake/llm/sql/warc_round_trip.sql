-- What the archives must hold: each page's payload, stored once if it has 100 bytes or more.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), placed AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER copies > 1 AS is_revisit, min(page_id) OVER copies AS first_id
    FROM payloads
    WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, first_id, NULL) AS refers_to
FROM placed
