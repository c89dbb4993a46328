"""DuckDB SQL equivalents, at default parameters, of the corpus queries whose exact result is expressible in SQL."""

from tagrip.plans.trends_sql import ascii_lower

_LOWERED = ascii_lower("coalesce(text, '')")

# Convert the digest from hex to base32: every five hex digits map to four base32 digits.
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS keeper
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(digest, 1 + 5 * (n // 4), 5))::BIGINT >> (15 - 5 * (n % 4))) & 31)]), ''
       ) AS payload_digest,
       if(page_id = keeper, 'response', 'revisit') AS record_type, nullif(keeper, page_id) AS refers_to
FROM payloads"""

_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(greatest(len(words) - 9, 1)), lambda n: array_to_string(words[n + 1:n + 10], ' '))) AS passage
    FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark) WHERE len(words) > 0
), passages AS (
    SELECT doc_id, width, unnest(range(len(words))) AS place,
           unnest(list_transform(range(len(words)), lambda n: array_to_string(words[n + 1:n + width], ' '))) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
          FROM passages JOIN windows USING (width, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(least(len(words), greatest(len(words) - 2, 1))), lambda n: array_to_string(words[n + 1:n + 3], ' ')
    )) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""
