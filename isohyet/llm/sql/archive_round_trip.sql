WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM pages
), stored AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS response_id FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, n, 5))::INTEGER + 1, 1)
        FOR n IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM stored
