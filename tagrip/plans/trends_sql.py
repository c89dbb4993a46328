"""DuckDB SQL equivalents of the tag queries, using their default parameters."""


def ascii_lower(expr: str) -> str:
    """Return a SQL expression that lowercases only the ASCII letters A-Z."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def ten_day_backfill_sql(posts_table: str, start_time: str, end_time: str) -> str:
    """Return SQL for the ten-day top 20 at 24-hour intervals from ``start_time`` to ``end_time``."""
    return f"""
    WITH weighed AS (
        SELECT base_time, tag, author, 4 - (epoch_us(base_time) - epoch_us(posted_at)) / 86400e6 AS weight
        FROM (SELECT unnest(tags) AS tag, author, posted_at FROM {posts_table})
        JOIN generate_series(TIMESTAMP '{start_time}', TIMESTAMP '{end_time}', INTERVAL 1 DAY) AS times(base_time)
          ON posted_at >= base_time - INTERVAL 240 HOUR AND posted_at < base_time
        WHERE regexp_matches(tag, '[$#@]')
    ), per_author AS (
        SELECT base_time, tag, author, sum(weight) / pow(0.8, least(count(*), 3)) AS weight
        FROM weighed GROUP BY base_time, tag, author
    ), per_tag AS (
        SELECT base_time, tag, sum(weight) - 10 * count(author) AS score, count(author) AS users
        FROM per_author GROUP BY base_time, tag HAVING count(author) <= 10
    )
    SELECT base_time, row_number() OVER (PARTITION BY base_time ORDER BY round(score, 6) DESC, tag)::INT AS pos,
           tag, score, users
    FROM per_tag QUALIFY pos <= 20"""


def ten_day_ranking_sql(posts_table: str, base_time: str) -> str:
    """Return SQL for the ten-day top 20 as of ``base_time``."""
    return f"SELECT pos, tag, score, users FROM ({ten_day_backfill_sql(posts_table, base_time, base_time)})"


TRENDING_TAGS = ten_day_ranking_sql("posts", "2024-11-15 13:00:00")

TRENDING_AT_LAST_MIDNIGHT = ten_day_ranking_sql("posts", "2024-11-16 00:00:00")

TRENDING_BACKFILL = ten_day_backfill_sql(
    "posts", "2024-10-27 00:00:00", "2024-11-16 00:00:00"
)

_THREE_DAY_RANKING_CTE = """
WITH recent AS (
    SELECT *, (epoch_us(TIMESTAMP '2024-11-15 01:00:00') - epoch_us(posted_at)) / 3600e6 AS age
    FROM (SELECT unnest(tags) AS tag, content, author, posted_at FROM archive_posts)
    WHERE tag IS NOT NULL AND posted_at >= '2024-11-12 01:00:00' AND posted_at < '2024-11-15 01:00:00'
), per_author AS (
    SELECT tag, author, avg(CASE WHEN age <= 24 THEN 10 * pow(1.0695, -age) ELSE 3 - age / 24 END) AS weight
    FROM recent GROUP BY tag, author
), niche AS (
    SELECT row_number() OVER (ORDER BY round(sum(weight), 6) DESC, tag)::INT AS pos,
           tag, sum(weight) AS score, count(author) AS users
    FROM per_author GROUP BY tag HAVING count(author) BETWEEN 2 AND 4
), entries AS (
    SELECT pos, tag, content, author, posted_at
    FROM recent JOIN niche USING (tag)
    QUALIFY row_number() OVER (PARTITION BY tag, content ORDER BY posted_at DESC, author NULLS LAST) = 1
)"""

TRENDING_RECENT = f"{_THREE_DAY_RANKING_CTE} SELECT * FROM niche WHERE pos <= 20"

TAG_DIGEST = f"""{_THREE_DAY_RANKING_CTE}
SELECT tag,
       list(content ORDER BY posted_at, content NULLS FIRST) AS posts,
       list(author ORDER BY posted_at, content NULLS FIRST) AS users,
       list(posted_at ORDER BY posted_at, content NULLS FIRST) AS post_dates
FROM entries WHERE pos <= 20 GROUP BY tag"""

TAG_DIGEST_PROMPTS = f"""{_THREE_DAY_RANKING_CTE}
SELECT tag, count(*) AS post_count,
       string_agg('- [' || strftime(posted_at, '%Y-%m-%d %H:%M:%S') || '] ' || coalesce(author, 'None') || ': '
                  || coalesce(content, 'None') || chr(10), '' ORDER BY posted_at, content NULLS FIRST) AS digest
FROM entries GROUP BY tag"""

TAG_HOURLY_TOTALS = """
SELECT tag, author, date_trunc('hour', posted_at) AS hour_start, count(*) AS mentions,
       sum(epoch_us(posted_at) - epoch_us(date_trunc('hour', posted_at)))::BIGINT AS offset_us
FROM (SELECT unnest(tags) AS tag, author, posted_at FROM posts WHERE ingested_at <= posted_at + INTERVAL 10 MINUTE)
WHERE tag IS NOT NULL GROUP BY ALL"""

TAG_MENTIONS_IN_WINDOW = """
SELECT * FROM (
    SELECT post_id, generate_subscripts(tags, 1)::INT AS entry_no, unnest(tags) AS tag, author, posted_at,
           (epoch_us(posted_at) - epoch_us(TIMESTAMP '2024-11-15 13:00:00')) / 3600e6 AS hours_offset
    FROM posts WHERE posted_at >= '2024-11-05 13:00:00' AND posted_at < '2024-11-15 13:00:00'
) WHERE tag IS NOT NULL"""

TAG_USAGE = """
SELECT tag, count(*) AS mentions, count(DISTINCT post_id) AS post_count, count(DISTINCT author) AS users,
       min(posted_at) AS first_at, max(posted_at) AS last_at
FROM (SELECT unnest(tags) AS tag, post_id, author, posted_at FROM posts)
WHERE tag IS NOT NULL GROUP BY tag"""

UNIQUE_TAGS = "SELECT DISTINCT tag FROM (SELECT unnest(tags) AS tag FROM archive_posts) WHERE tag IS NOT NULL"

LATEST_TAG_POSTS = """
SELECT * FROM (SELECT unnest(tags) AS tag, content, author, posted_at FROM archive_posts)
WHERE tag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tag, content ORDER BY posted_at DESC NULLS LAST, author NULLS LAST) = 1"""

TAG_EXTRACTIVE_SUMMARY = f"""
WITH documents AS (
    SELECT DISTINCT content FROM archive_posts WHERE content IS NOT NULL
), terms AS (
    SELECT content, unnest(regexp_extract_all({ascii_lower("content")}, '[a-z0-9_]+')) AS term FROM documents
), rarities AS (
    SELECT term, ln((SELECT count(*) FROM documents) / count(DISTINCT content)) AS rarity FROM terms GROUP BY term
), weights AS (
    SELECT content, sum(rarity) AS weight FROM terms JOIN rarities USING (term) GROUP BY content
), tagged AS (
    SELECT DISTINCT tag, content, coalesce(weight, 0) AS weight
    FROM (SELECT unnest(tags) AS tag, content FROM archive_posts) LEFT JOIN weights USING (content)
    WHERE tag IS NOT NULL AND content IS NOT NULL
)
SELECT tag, count(*) OVER (PARTITION BY tag) AS document_count, weight,
       trim(content, ' ' || chr(9) || chr(10) || chr(13)) AS summary
FROM tagged QUALIFY row_number() OVER (PARTITION BY tag ORDER BY round(weight, 6) DESC, content) = 1"""

PHRASE_COUNTS = r"""
WITH recent AS (
    SELECT * FROM (
        SELECT 'posts' AS table_name, content, author, posted_at FROM posts
        UNION ALL
        SELECT 'archive_posts', content, author, posted_at FROM archive_posts)
    WHERE posted_at >= '2024-11-05 13:00:00' AND posted_at < '2024-11-15 13:00:00'
)
SELECT phrase, names.table_name, count(posted_at) AS post_count, count(DISTINCT author) AS users,
       min(posted_at) AS first_at, max(posted_at) AS last_at
FROM unnest(['\', 'it''s', '$5K', '_x', '%', ''' OR 1=1 --']) AS phrases(phrase)
CROSS JOIN unnest(['posts', 'archive_posts']) AS names(table_name)
LEFT JOIN recent ON recent.table_name = names.table_name AND contains(content, phrase)
GROUP BY phrase, names.table_name"""
