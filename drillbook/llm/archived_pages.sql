WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes FROM pages
),
responses AS (
    SELECT *, if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS response_id FROM payloads
)
SELECT
    page_id,
    payload_bytes,
    sha1(payload) AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM responses
