"""Parse and validate the labelling model's replies, which are expected to be ``{"tags": [...]}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output contract: 1 to 17 tags, each containing only these characters.
TAG_CHARACTERS = "[a-z0-9 @#$_]"
MIN_TAGS = 1
MAX_TAGS = 17

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# JSON parsing is slow, especially on invalid input, so two regex checks bypass it: a fast path for
# plain replies (the expected format with no escapes) and a prefilter for the outer structure of
# any JSON value. A space in these patterns stands for optional JSON whitespace.
_PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_REPLY_PATTERN = rf'\A \{{ "tags" : \[ (?:{_PLAIN_STRING_PATTERN} (?:, {_PLAIN_STRING_PATTERN} )*+)?\] \}} \z'
_JSON_OUTLINE_PATTERN = r'(?s)\A (?:\{ (?:".*)?\}|\[.*\]|".*"|[-+.\w]++) \z'


def is_well_formed(tag: Column) -> Column:
    """Return true if the tag is non-empty and contains only allowed characters."""
    return tag.rlike(rf"\A{TAG_CHARACTERS}+\z")


def with_parsed_tags(replies: DataFrame) -> DataFrame:
    """Replace ``body`` with a parse ``status`` and ``tags``. Malformed input never fails the job.

    The status is no_reply, invalid_json, wrong_shape, missing_key or ok. Tags are deduplicated and
    sorted by code point when ok, empty when the key is missing, and null otherwise.
    """
    status_sql = """
        CASE WHEN body IS NULL THEN 'no_reply'
             WHEN NOT is_json THEN 'invalid_json'
             WHEN is_object AND NOT has_tags THEN 'missing_key'
             WHEN forall(items, item -> item IS NOT NULL) THEN 'ok'
             ELSE 'wrong_shape' END"""
    tags_sql = "CASE status WHEN 'ok' THEN sort_array(array_distinct(items)) WHEN 'missing_key' THEN array() END"
    other_cols = [name for name in replies.columns if name != "body"]
    return (
        _with_reply_fields(replies)
        .withColumn("status", F.expr(status_sql))
        .selectExpr(*other_cols, "status", f"{tags_sql} AS tags")
    )


def with_violations(replies: DataFrame) -> DataFrame:
    """Replace ``body`` with ``is_valid`` and ``violations``, the failed validation rules in alphabetical order."""
    rules = {
        "bad_item": rf"exists(items, item -> item IS NULL OR item NOT RLIKE r'\A{TAG_CHARACTERS}+\z')",
        "extra_key": "has_other_keys",
        "missing_tags": "is_object AND NOT has_tags",
        "not_list": "has_tags AND items IS NULL",
        "not_object": "NOT is_object",
        "too_few": f"array_size(items) < {MIN_TAGS}",
        "too_many": f"array_size(items) > {MAX_TAGS}",
    }
    violations_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    other_cols = [name for name in replies.columns if name != "body"]
    validated_df = _with_reply_fields(replies).withColumn(
        "violations", F.expr(f"array_compact(array({violations_sql}))")
    )
    return validated_df.selectExpr(
        *other_cols, "size(violations) = 0 AS is_valid", "violations"
    )


def with_failure_flag(replies: DataFrame) -> DataFrame:
    """Replace ``body`` with ``failed``, which is true unless the body is exactly one strict JSON object."""
    other_cols = [name for name in replies.columns if name != "body"]
    return _with_json_checks(replies).selectExpr(*other_cols, "NOT is_object AS failed")


def _with_json_checks(replies: DataFrame) -> DataFrame:
    """Add is_json, is_object and ``_value``, the body with its strings prefixed (null on the fast path).

    from_json ignores trailing text and coerces numbers and arrays to strings. Prefixing every string
    with 's' distinguishes real strings from coerced values. It also guarantees the body cannot contain
    the sentinel "end", so parsing that as the next element proves there is no trailing text.
    """
    prefixed_body = F.regexp_replace("body", _JSON_STRING_PATTERN, '"s$1"')
    parsed_pair = F.from_json(
        F.concat(F.lit("["), prefixed_body, F.lit(',"end"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    flagged_df = _with_pushdown_barrier(
        replies, "_plain", _body_matches(_PLAIN_REPLY_PATTERN).eqNullSafe(True)
    )
    needs_parsing = ~F.col("_plain") & _body_matches(_JSON_OUTLINE_PATTERN)
    return _with_pushdown_barrier(
        flagged_df, "_pair", F.when(needs_parsing, parsed_pair)
    ).selectExpr(
        "*",
        "get(_pair, 0) AS _value",
        "_plain OR get(_pair, 1) <=> 'end' AS is_json",
        "_plain OR is_json AND startswith(_value, '{') <=> true AS is_object",
    )


def _with_reply_fields(replies: DataFrame) -> DataFrame:
    """Add the JSON checks plus has_tags, has_other_keys and items (the last tags array, with non-strings as null)."""
    members_sql = (
        "map_entries(from_json(if(is_object, _value, NULL), 'map<string, string>'))"
    )
    items_sql = """
        CASE WHEN _plain THEN regexp_extract_all(substr(body, instr(body, '[')), '"([^"]*+)"')
             WHEN startswith(_tags.value, '[') THEN transform(
                 from_json(_tags.value, 'array<string>'), item -> if(startswith(item, 's'), substr(item, 2), NULL))
        END"""
    fields_df = _with_pushdown_barrier(
        _with_json_checks(replies), "_members", F.expr(members_sql)
    ).selectExpr(
        "*",
        "try_element_at(filter(_members, member -> member.key = 'stags'), -1) AS _tags",
        "_plain OR _tags IS NOT NULL AS has_tags",
        "exists(_members, member -> member.key != 'stags') AS has_other_keys",
    )
    return _with_pushdown_barrier(fields_df, "items", F.expr(items_sql))


def _body_matches(pattern: str) -> Column:
    return F.col("body").rlike(pattern.replace(" ", r"[ \t\r\n]*+"))


def _with_pushdown_barrier(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add a column by exploding a single-element array, so predicate pushdown cannot duplicate its expression."""
    return df.withColumn(col_name, F.explode(F.array(value)))
