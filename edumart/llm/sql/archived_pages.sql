WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           row_number() OVER largest_first AS place, first_value(page_id) OVER largest_first AS original
    FROM pages
    WINDOW largest_first AS (PARTITION BY coalesce(html, '') ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n + 1:n + 5])::INTEGER + 1] FOR n IN range(0, 160, 5)], ''
       ) AS payload_digest,
       if(place = 1, 'response', 'revisit') AS record_type, if(place = 1, NULL, original) AS refers_to
FROM payloads
