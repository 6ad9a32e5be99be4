WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
  FROM pages
), firsts AS (
  SELECT *, min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest) AS first_id
  FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN nullif(first_id, page_id) IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM firsts
