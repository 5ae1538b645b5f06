WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex_digest,
        nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex_digest, i // 8 * 10 + 1, 10))::BIGINT >> (35 - i % 8 * 5)) & 31)
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    refers_to
FROM payloads
