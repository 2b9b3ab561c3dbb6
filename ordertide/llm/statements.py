"""DuckDB SQL reference implementations of some `queries`, used by the tests to verify results.

These statements share no code with the operators and are not designed to scale.
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, words[start:start + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items WHERE size > 0)
),
stretches AS (
    SELECT doc_id, start, words[start:start + size - 1] AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS start
        FROM texts, (SELECT DISTINCT size FROM windows)
    )
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM stretches JOIN windows USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, words[start:start + 4] AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM texts)
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, min(origin) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
),
letters AS (
    SELECT page_id, place, ('0x' || substr(digits, place // 4 * 5 + 1, 5))::INT AS twenty_bits,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[(twenty_bits >> (15 - place % 4 * 5)) % 32 + 1] AS letter
    FROM (SELECT page_id, digits, unnest(range(32)) AS place FROM payloads)
),
digests AS (
    SELECT page_id, string_agg(letter, '' ORDER BY place) AS payload_digest FROM letters GROUP BY 1
)
SELECT page_id, strlen(payload) AS payload_bytes, payload_digest,
    IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads JOIN digests USING (page_id)
"""

EXACT_DEDUP_SQL = r"""
SELECT doc_id,
    first(doc_id) OVER (copies ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
    count(*) OVER copies AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT *, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""
