"""DuckDB SQL equivalents of the loading queries, using their default parameters."""

from tagrip.plans.labelling_sql import PARSED_RESPONSES_CTE

_FEED_CTE = """
WITH feed AS (
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price, if(isnan(market_cap), NULL, market_cap) AS market_cap),
           TIMESTAMP '2024-11-16 00:00:00' AS loaded_at
    FROM token_feed
), conformed AS (
    SELECT token_id, ticker, token_name, category, price, market_cap, holders, loaded_at, feed_id FROM feed
), after_inserts AS (
    SELECT * FROM tokens
    UNION ALL
    SELECT * EXCLUDE (feed_id) FROM conformed ANTI JOIN tokens USING (token_id) WHERE token_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY feed_id) = 1
), latest AS (
    SELECT *, arg_max(category, feed_id) OVER (PARTITION BY token_id) AS known_category FROM feed
    QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY feed_id DESC) = 1
)"""

CONFORMED_FEED = f"{_FEED_CTE} SELECT * EXCLUDE (feed_id) FROM conformed"

TOKENS_AFTER_APPEND = f"{_FEED_CTE} SELECT * FROM tokens UNION ALL SELECT * EXCLUDE (feed_id) FROM conformed"

_LATEST_QUOTE_COLUMNS = """
    CASE WHEN feed_id IS NULL THEN t.price ELSE latest.price END AS price,
    CASE WHEN feed_id IS NULL THEN t.market_cap ELSE latest.market_cap END AS market_cap,
    CASE WHEN feed_id IS NULL THEN t.holders ELSE latest.holders END AS holders"""

TOKENS_AFTER_OVERWRITE = f"""{_FEED_CTE}
SELECT token_id, t.ticker, t.token_name, t.category, {_LATEST_QUOTE_COLUMNS},
       coalesce(latest.loaded_at, t.loaded_at) AS loaded_at
FROM after_inserts AS t LEFT JOIN latest USING (token_id)"""

TOKENS_AFTER_COALESCE = f"""{_FEED_CTE}
SELECT token_id, t.ticker, t.token_name, coalesce(known_category, t.category) AS category, t.price, t.market_cap,
       CASE WHEN feed_id IS NULL THEN t.holders ELSE latest.holders END AS holders, t.loaded_at
FROM after_inserts AS t LEFT JOIN latest USING (token_id)"""

TOKENS_AFTER_STREAM = f"""{_FEED_CTE}
SELECT token_id, t.ticker, coalesce(known_category, t.category) AS category, {_LATEST_QUOTE_COLUMNS}, feed_id AS last_feed_id
FROM after_inserts AS t LEFT JOIN latest USING (token_id)"""

LISTINGS = """
SELECT feed_id, venue, token_id, quote_asset, ticker,
       CASE WHEN whole THEN first_value(observed_at) OVER latest_first ELSE observed_at END AS observed_at
FROM (
    SELECT DISTINCT *, venue IS NOT NULL AND token_id IS NOT NULL AND quote_asset IS NOT NULL AS whole FROM token_feed
)
WINDOW latest_first AS (PARTITION BY venue, token_id, quote_asset ORDER BY feed_id DESC)
QUALIFY NOT whole OR lead(feed_id) OVER latest_first IS NULL"""

SNAPSHOTS = f"""{_FEED_CTE}
SELECT * FROM (
    SELECT token_id, loaded_at AS snapshot_at, NULL::BIGINT AS feed_id, price, market_cap, holders FROM tokens
    UNION
    SELECT token_id, observed_at, feed_id, price, market_cap, holders FROM feed
)
QUALIFY token_id IS NULL OR snapshot_at IS NULL
     OR row_number() OVER (PARTITION BY token_id, snapshot_at ORDER BY feed_id NULLS FIRST) = 1"""

FEED_LOAD_REPORT = """
WITH feed AS (
    SELECT DISTINCT feed_id, token_id, venue, quote_asset, observed_at, loaded_at
    FROM token_feed LEFT JOIN tokens USING (token_id)
), fates AS (
    SELECT 'tokens' AS table_name,
           CASE WHEN token_id IS NULL THEN 'rejected'
                WHEN loaded_at IS NULL AND feed_id = min(feed_id) OVER (PARTITION BY token_id) THEN 'inserted'
                ELSE 'updated' END AS fate
    FROM feed
    UNION ALL
    SELECT 'snapshots',
           CASE WHEN token_id IS NULL OR observed_at IS NULL THEN 'inserted'
                WHEN observed_at = loaded_at THEN 'ignored'
                WHEN feed_id = min(feed_id) OVER (PARTITION BY token_id, observed_at) THEN 'inserted'
                ELSE 'ignored' END
    FROM feed
    UNION ALL
    SELECT 'listings',
           CASE WHEN venue IS NULL OR token_id IS NULL OR quote_asset IS NULL THEN 'inserted'
                WHEN feed_id = min(feed_id) OVER (PARTITION BY venue, token_id, quote_asset) THEN 'inserted'
                ELSE 'updated' END
    FROM feed
    UNION ALL
    SELECT unnest(['tokens', 'snapshots']), 'stored' FROM tokens
)
SELECT table_name, count(*) FILTER (fate = 'stored') AS rows_before, count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'updated') AS updated, count(*) FILTER (fate = 'ignored') AS ignored,
       count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate IN ('stored', 'inserted')) AS rows_after
FROM (SELECT unnest(['tokens', 'snapshots', 'listings']) AS table_name) LEFT JOIN fates USING (table_name)
GROUP BY table_name"""

POSTS_AFTER_RELABELLING = f"""
WITH {PARSED_RESPONSES_CTE}, batch AS (
    SELECT post_id, arg_max(tags, response_id) AS new_tags FROM replies WHERE status = 'ok' GROUP BY post_id
)
SELECT post_id, content, posted_at, author, coalesce(new_tags, tags) AS tags, new_tags IS NOT NULL AS updated
FROM posts LEFT JOIN batch USING (post_id)"""

ARCHIVE_AFTER_RELABELLING = """
WITH batch AS (
    SELECT content, posted_at, author, arg_max(tags, post_id) AS new_tags FROM posts WHERE tags IS NOT NULL GROUP BY ALL
)
SELECT content, posted_at, author, coalesce(new_tags, tags) AS tags, new_tags IS NOT NULL AS updated
FROM archive_posts LEFT JOIN batch USING (content, posted_at, author)"""
