"""DuckDB SQL equivalents of the labelling queries, using their default parameters."""

from tagrip.plans.trends_sql import ascii_lower, ten_day_ranking_sql

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject them before parsing.
PARSED_RESPONSES_CTE = r"""
checked AS (
    SELECT DISTINCT response_id, post_id, received_at, body,
           CASE WHEN json_valid(body)
                 AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN body END AS strict
    FROM label_responses
), members AS (
    SELECT *, coalesce(json_type(strict) = 'OBJECT', false) AS is_object, json_keys(strict) AS keys,
           list_reverse(json_extract(strict, '$.*'))[list_position(list_reverse(json_keys(strict)), 'tags')] AS list
    FROM checked
), dissected AS (
    SELECT *, coalesce(json_type(list) = 'ARRAY', false) AS is_list, json_extract_string(list, '$[*]') AS items,
           len(list_filter(json_type(list, '$[*]'), lambda kind: kind <> 'VARCHAR')) = 0 AS only_strings
    FROM members
), replies AS (
    SELECT *,
           CASE WHEN body IS NULL THEN 'no_reply'
                WHEN strict IS NULL THEN 'invalid_json'
                WHEN is_object AND NOT list_contains(keys, 'tags') THEN 'missing_key'
                WHEN is_list AND only_strings THEN 'ok'
                ELSE 'wrong_shape' END AS status,
           CASE status WHEN 'ok' THEN list_sort(list_distinct(items)) WHEN 'missing_key' THEN [] END AS tags
    FROM dissected
)"""

_REPOST_HANDLE_EXPR = (
    "lower(nullif(regexp_extract(content, '^RT (@[A-Za-z0-9_]+): ', 1), ''))"
)
_LAST_DAY_FILTER = "posted_at BETWEEN '2024-11-15 00:00:00' AND '2024-11-16 00:00:00'"
_TAGS_WITHOUT_HANDLE_EXPR = (
    "list_filter(tags, lambda tag: handle IS NULL OR tag IS DISTINCT FROM handle)"
)


def _extract_prefixed_tags_sql(lowercase_expr: str) -> str:
    """Build SQL that extracts #, @ and $ tags, first blanking markers after a word character as DuckDB lacks lookbehind."""
    return rf"regexp_extract_all(regexp_replace({lowercase_expr}, '(\w)[#@$]', '\1 ', 'g'), '[#@]\w+|\$[a-z]\w*')"


LABEL_BACKLOG = """
SELECT row_number() OVER (ORDER BY posted_at DESC NULLS FIRST, post_id)::INT AS pos,
       post_id, content, posted_at, author
FROM posts WHERE tags IS NULL QUALIFY pos <= 300"""

LABEL_RUN = f"""
WITH {PARSED_RESPONSES_CTE}, first_replies AS (
    SELECT post_id, tags AS new_tags FROM replies
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY response_id) = 1
), batch AS (
    SELECT post_id, new_tags, true AS taken FROM ({LABEL_BACKLOG}) LEFT JOIN first_replies USING (post_id)
), labelled AS (
    SELECT post_id, coalesce(tags, new_tags) AS tags, taken, CASE WHEN {_LAST_DAY_FILTER} THEN {_REPOST_HANDLE_EXPR} END AS handle
    FROM posts LEFT JOIN batch USING (post_id)
)
SELECT post_id, {_TAGS_WITHOUT_HANDLE_EXPR} AS tags, coalesce(taken, false) AS taken,
       coalesce(list_contains(labelled.tags, handle), false) AS cleaned
FROM labelled"""

_RETRIED_LABELS_CTE = f"""{PARSED_RESPONSES_CTE}, tries AS (
    SELECT post_id, tags AS new_tags, row_number() OVER (PARTITION BY post_id ORDER BY response_id) AS attempt
    FROM replies
), outcomes AS (
    SELECT post_id, arg_min(new_tags, attempt) FILTER (new_tags IS NOT NULL) AS new_tags,
           coalesce(min(attempt) FILTER (new_tags IS NOT NULL), count(*)) AS attempts
    FROM tries GROUP BY post_id
), retried AS (
    SELECT posts.* REPLACE (coalesce(tags, new_tags) AS tags),
           CASE WHEN posts.tags IS NULL THEN coalesce(attempts, 0) ELSE 0 END::INT AS attempts
    FROM posts LEFT JOIN outcomes USING (post_id)
)"""

LABELLED_ON_ARRIVAL = f"""
WITH {_RETRIED_LABELS_CTE}
SELECT post_id, {_TAGS_WITHOUT_HANDLE_EXPR} AS tags, attempts
FROM (
    SELECT *, CASE WHEN posted_at BETWEEN ingested_at - INTERVAL 24 HOUR AND ingested_at THEN {_REPOST_HANDLE_EXPR} END AS handle
    FROM retried
)"""

TRENDING_AFTER_LABELLING = f"""
WITH {_RETRIED_LABELS_CTE}, cleaned AS (
    SELECT author, posted_at, {_TAGS_WITHOUT_HANDLE_EXPR} AS tags
    FROM (SELECT *, CASE WHEN {_LAST_DAY_FILTER} THEN {_REPOST_HANDLE_EXPR} END AS handle FROM retried)
)
{ten_day_ranking_sql("cleaned", "2024-11-16 00:00:00")}"""

LABEL_RUN_LOG = f"""
WITH {PARSED_RESPONSES_CTE}
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS run_start, count(*) AS replies,
       count(DISTINCT post_id) AS post_count, count(*) FILTER (NOT is_object) AS failed,
       max(received_at) AS finished_at,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS elapsed_seconds
FROM replies GROUP BY run_start"""

PARSED_LABEL_RESPONSES = f"WITH {PARSED_RESPONSES_CTE} SELECT response_id, post_id, status, tags FROM replies"

VALIDATED_LABEL_RESPONSES = f"""
WITH {PARSED_RESPONSES_CTE}, judged AS (
    SELECT response_id, CASE WHEN NOT is_object THEN ['not_object'] ELSE list_filter([
        CASE WHEN is_list AND NOT only_strings
               OR len(list_filter(items, lambda item: NOT regexp_full_match(item, '[a-z0-9 @#$_]+'))) > 0
             THEN 'bad_item' END,
        CASE WHEN len(list_filter(keys, lambda name: name <> 'tags')) > 0 THEN 'extra_key' END,
        CASE WHEN NOT list_contains(keys, 'tags') THEN 'missing_tags' WHEN NOT is_list THEN 'not_list'
             WHEN len(items) = 0 THEN 'too_few' WHEN len(items) > 17 THEN 'too_many' END
    ], lambda rule: rule IS NOT NULL) END AS violations
    FROM replies
)
SELECT response_id, len(violations) = 0 AS is_valid, violations FROM judged"""

TAGS_BY_RULES = rf"""
WITH texts AS (
    SELECT post_id, {ascii_lower("content")} AS text FROM posts
), vocabulary AS (
    SELECT {ascii_lower("tag")} AS tag, kind FROM tag_vocabulary
), occurring AS MATERIALIZED (
    SELECT post_id, text, tag FROM texts JOIN vocabulary ON contains(text, tag) WHERE kind = 'existing' AND tag <> ''
), found AS (
    SELECT post_id, unnest({_extract_prefixed_tags_sql("text")}) AS tag FROM texts
    UNION
    SELECT post_id, tag FROM occurring WHERE regexp_matches(text, '(^|\W)' || regexp_escape(tag) || '(\W|$)')
), allowed AS (
    SELECT post_id, list(tag ORDER BY tag)[:17] AS tags
    FROM found WHERE tag NOT IN (SELECT tag FROM vocabulary WHERE kind = 'banned') GROUP BY post_id
)
SELECT post_id, coalesce(tags, []) AS tags FROM texts LEFT JOIN allowed USING (post_id)"""

# Requires an in_use CTE of tags. DuckDB's levenshtein counts bytes, so check for edit distance <= 1 on code points instead.
_NEAREST_VOCABULARY_CTE = """allowed AS (
    SELECT tag AS entry FROM tag_vocabulary WHERE kind = 'existing'
    EXCEPT SELECT tag FROM tag_vocabulary WHERE kind = 'banned'
), near AS MATERIALIZED (
    SELECT tag, entry, (tag <> entry)::INT AS edits FROM in_use JOIN allowed
    ON abs(length(tag) - length(entry)) <= 1 AND (tag = entry OR NOT regexp_matches(tag, '^[$#@]'))
), nearest AS (
    SELECT * FROM near
    WHERE list_bool_or(list_transform(range(length(tag) + 1), lambda n: left(tag, n) = left(entry, n)
          AND (tag[n + 2:] IN (entry[n + 1:], entry[n + 2:]) OR tag[n + 1:] = entry[n + 2:])))
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY edits, entry) = 1
)"""

CANONICAL_TAGS = f"""
WITH in_use AS (
    SELECT tag, count(*) AS mentions FROM (SELECT unnest(tags) AS tag FROM posts) WHERE tag IS NOT NULL GROUP BY tag
), {_NEAREST_VOCABULARY_CTE}
SELECT tag, mentions, coalesce(entry, tag) AS canonical, edits FROM in_use LEFT JOIN nearest USING (tag)"""

_ALLOWED_TAG_FILTER = """regexp_full_match(tag, '[a-z0-9 @#$_]+')
    AND tag NOT IN (SELECT tag FROM tag_vocabulary WHERE kind = 'banned')"""

LABELS_WITHIN_RULES = f"""
WITH {_RETRIED_LABELS_CTE}, waiting AS (
    SELECT retried.* FROM retried JOIN posts USING (post_id) WHERE posts.tags IS NULL
), offered AS (
    SELECT post_id, {ascii_lower("unnest(tags)")} AS tag, true AS is_given FROM waiting
    UNION ALL
    SELECT post_id, unnest({_extract_prefixed_tags_sql(ascii_lower("content"))}), false FROM waiting WHERE tags IS NOT NULL
), in_use AS (
    SELECT DISTINCT tag FROM offered WHERE {_ALLOWED_TAG_FILTER}
), {_NEAREST_VOCABULARY_CTE}, lists AS (
    SELECT post_id, list_sort(list_distinct(list(coalesce(entry, in_use.tag))))[:17] AS kept,
           list_sort(list_distinct(list(offered.tag) FILTER (is_given AND in_use.tag IS NULL))) AS rejected
    FROM offered LEFT JOIN in_use USING (tag) LEFT JOIN nearest USING (tag) GROUP BY post_id
)
SELECT post_id, if(tags IS NULL, NULL, coalesce(kept, [])) AS tags,
       if(waiting.tags IS NULL, NULL, coalesce(rejected, [])) AS rejected
FROM waiting LEFT JOIN lists USING (post_id)"""

TAGGING_REQUESTS = f"""
WITH improper AS (
    SELECT post_id FROM (SELECT post_id, unnest(tags) AS tag FROM posts) WHERE ({_ALLOWED_TAG_FILTER}) IS NOT TRUE
), examples AS (
    SELECT * FROM posts ANTI JOIN improper USING (post_id) WHERE content IS NOT NULL AND len(tags) BETWEEN 1 AND 17
    ORDER BY posted_at DESC NULLS LAST, post_id LIMIT 9
), prompt AS (
    SELECT concat(
        E'Tag this post.\\nExisting: ', string_agg(DISTINCT tag, ', ' ORDER BY tag) FILTER (kind = 'existing'),
        E'\\nBanned: ', string_agg(DISTINCT tag, ', ' ORDER BY tag) FILTER (kind = 'banned'), E'\\n',
        (SELECT string_agg(concat('Post: ', content, E'\\nTags: ', array_to_string(tags, ', '), E'\\n'), ''
                           ORDER BY posted_at DESC NULLS LAST, post_id) FROM examples)) AS system_text
    FROM tag_vocabulary
)
SELECT post_id, system_text, 'Post: ' || coalesce(content, 'None') AS user_text FROM posts, prompt WHERE tags IS NULL"""

# A post is labelled by the first run at which both the post and a usable response have arrived.
_POST_OUTCOMES_CTE = f"""{PARSED_RESPONSES_CTE}, fates AS MATERIALIZED (
    SELECT posts.* REPLACE (coalesce(posts.tags, replies.tags) AS tags),
           greatest(date_trunc('day', greatest(ingested_at, received_at) + INTERVAL 86399999999 MICROSECOND),
                    TIMESTAMP '2024-11-12') AS ready_at
    FROM posts LEFT JOIN replies ON posts.post_id = replies.post_id AND posts.tags IS NULL AND replies.tags IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY posts.post_id ORDER BY ready_at, response_id) = 1
)"""


def _published_ranking_sql(run_time: str) -> str:
    """Build SQL for the ranking and backlog size published by the midnight run at ``run_time``.

    A repost's handle is removed if the repost was labelled and at most a day old at this or any earlier run.
    """
    first_eligible_run = "greatest(ready_at, date_trunc('day', posted_at + INTERVAL 86399999999 MICROSECOND))"
    is_cleaned = f"{first_eligible_run} <= least(TIMESTAMP '{run_time}', posted_at + INTERVAL 24 HOUR)"
    stored_posts = f"""(
        SELECT author, posted_at, {_TAGS_WITHOUT_HANDLE_EXPR} AS tags
        FROM (SELECT *, CASE WHEN {is_cleaned} THEN {_REPOST_HANDLE_EXPR} END AS handle FROM fates WHERE ready_at <= '{run_time}'))"""
    backlog_filter = (
        f"ingested_at <= '{run_time}' AND (tags IS NULL OR ready_at > '{run_time}')"
    )
    return f"""
    SELECT TIMESTAMP '{run_time}' AS base_time, *, (SELECT count(*) FROM fates WHERE {backlog_filter}) AS backlog
    FROM ({ten_day_ranking_sql(stored_posts, run_time)})"""


RANKINGS_AFTER_EACH_RUN = f"WITH {_POST_OUTCOMES_CTE}" + " UNION ALL ".join(
    _published_ranking_sql(f"2024-11-{day} 00:00:00") for day in range(12, 17)
)

MARKER_RECALL = f"""
WITH required AS (
    SELECT post_id, tags, {_REPOST_HANDLE_EXPR} AS handle, unnest(list_distinct({_extract_prefixed_tags_sql(ascii_lower("content"))})) AS tag
    FROM posts WHERE tags IS NOT NULL
)
SELECT tag[1] AS marker, count(*) AS required, count(*) FILTER (list_contains(tags, tag)) AS found,
       count(DISTINCT post_id) FILTER (NOT list_contains(tags, tag)) AS posts_missing,
       avg(list_contains(tags, tag)::INT) AS recall
FROM required WHERE tag IS DISTINCT FROM handle GROUP BY marker"""

CLEANED_REPOSTS = f"""
SELECT post_id, handle, {_TAGS_WITHOUT_HANDLE_EXPR} AS tags,
       coalesce(len(list_filter(reposts.tags, lambda tag: tag = handle)), 0)::INT AS removed
FROM (SELECT *, {_REPOST_HANDLE_EXPR} AS handle FROM posts WHERE {_LAST_DAY_FILTER}) AS reposts WHERE handle IS NOT NULL"""

LABELLED_POSTS_FROM_CSV = """
SELECT post_id, nullif(content, '') AS content, posted_at, nullif(author, '') AS author, tags
FROM posts WHERE tags IS NOT NULL"""
