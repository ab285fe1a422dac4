SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN original = page_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           CASE WHEN payload_bytes >= 1000 THEN max(page_id) OVER (PARTITION BY payload)
                ELSE page_id
           END AS original
    FROM pages
)
