"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH hashed AS (SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digits FROM pages),
grouped AS (SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id FROM hashed)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digits, 1 + place // 8 * 10, 10))::BIGINT >> (35 - place % 8 * 5)) & 31)
        ] FOR place IN range(32)
    ], '') AS payload_digest,
    CASE WHEN page_id IS DISTINCT FROM first_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN page_id IS DISTINCT FROM first_id THEN first_id END AS refers_to
FROM grouped
"""
