WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    -- Base32: every five hex digits give four letters.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(sha1(payload), 1 + 5 * (letter // 4), 5))::INT >> (15 - 5 * (letter % 4))) & 31)]
        FOR letter IN range(32)], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
