"""Independent DuckDB SQL reference implementations for cross-checking the corpus reports.

The queries read the corpus tables by name and favour readability over performance.
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), true, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), placed AS (
    SELECT text_no, item_id, is_item, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS phrase
    FROM placed
), windows AS (
    SELECT DISTINCT item_id, phrase, len(phrase) AS width
    FROM ahead WHERE is_item AND len(phrase) = least(n_words, 10)
), phrases AS (
    SELECT text_no, place, phrase[:width] AS phrase
    FROM ahead, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT text_no, item_id, unnest(range(place, place + width)) AS hit
    FROM phrases JOIN windows USING (phrase)
), found AS (
    SELECT text_no, count(DISTINCT hit) AS hit_words, list_sort(list_distinct(list(item_id))) AS ids
    FROM hits GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    hit_words IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (text_no) WHERE NOT is_item
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), ranked AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex_digest,
        max(page_id) OVER (PARTITION BY payload) AS original,
        original IS NOT NULL AND page_id IS DISTINCT FROM original AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes,
    -- Five hexadecimal digits make four of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            (CAST('0x' || substr(hex_digest, k // 4 * 5 + 1, 5) AS INT) >> 15 - k % 4 * 5) % 32 + 1
        ] FOR k IN range(32)
    ], '') AS payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN original END AS refers_to
FROM ranked
"""
