"""Rule-based tagging and tag validation using manually curated tag lists.

A vocabulary has the columns ``tag`` and ``kind``, which is 'existing' or 'banned'.
"""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tagrip.functions.text import (
    WORD_CHARACTER,
    ascii_lower,
    extract_tags,
    extract_repost_handle,
    contains_whole_word,
    extract_words,
)
from tagrip.operators.joins import lookup_join
from tagrip.operators.posts.replies import MAX_TAGS, is_well_formed

# Vocabularies up to this size are inlined as literals; larger ones are joined.
SMALL_VOCABULARY_THRESHOLD = 2_000


def tag_by_rules(
    posts: DataFrame,
    vocabulary: DataFrame,
    max_tags: int = MAX_TAGS,
    small: int = SMALL_VOCABULARY_THRESHOLD,
) -> DataFrame:
    """Extract cashtags, hashtags, handles and known names for each post_id, excluding banned tags.

    A name matches only with no word character on either side. Tags are lower-cased, deduplicated
    and sorted by code point. A vocabulary of at most ``small`` entries requires no shuffle.
    """
    text = F.col("_text")
    entries = _with_first_word_key(vocabulary).take(small + 1)
    if len(entries) > small:
        text_df = with_related_entries(posts.select("post_id", "content"), vocabulary)
        text_df = text_df.withColumn("_text", ascii_lower(F.col("content")))
        matched_names = F.filter(
            "existing", lambda name: contains_whole_word(name, text)
        )
        banned_tags = F.col("banned")
    else:
        text_df = posts.withColumn("_text", ascii_lower(F.col("content")))
        matched_names = _find_names_in_text(
            text, [entry for entry in entries if entry.kind == "existing"]
        )
        banned_tags = _typed_literal(
            sorted({entry.tag for entry in entries if entry.kind == "banned"}),
            "array<string>",
        )
    matched_tags = F.sort_array(
        F.array_except(F.concat(extract_tags(text), matched_names), banned_tags)
    )
    return text_df.select(
        "post_id",
        F.coalesce(F.slice(matched_tags, 1, max_tags), F.array()).alias("tags"),
    )


def with_related_entries(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``existing`` and ``banned`` arrays of lower-cased vocabulary entries whose first word occurs in the post."""
    join_keys = F.array_distinct(
        F.array_append(extract_words(ascii_lower(F.col("content"))), "")
    )
    related_df = (
        lookup_join(
            posts.select("post_id", F.explode(join_keys).alias("key")),
            _with_first_word_key(vocabulary).distinct(),
            ["key"],
        )
        .groupBy("post_id")
        .agg(
            *(
                F.expr(f"collect_set(tag) FILTER (WHERE kind = '{kind}') AS {kind}")
                for kind in ("existing", "banned")
            )
        )
    )
    return posts.join(related_df, "post_id", "left").withColumns(
        {
            kind: F.expr(f"sort_array(coalesce({kind}, array()))")
            for kind in ("existing", "banned")
        }
    )


def with_canonical_tag(tags: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Fuzzy-match distinct tags, adding the nearest allowed entry (``canonical``) and its edit distance (``edits``).

    The maximum edit distance is 1, and ties are broken by code point order. Tags that start with a
    marker only match exactly. Unmatched tags map to themselves, with null edits. Two strings within
    one edit become equal after deleting at most one character from each (symmetric delete), so an
    equi-join on those variants finds every match.
    """
    allowed_df = vocabulary.groupBy("tag").agg(
        F.expr("any(kind = 'existing') AND NOT any(kind = 'banned') AS ok")
    )
    allowed_df = allowed_df.where("ok").selectExpr("tag AS entry")
    max_match_length = vocabulary.agg(F.expr("max(length(tag)) + 1")).scalar()

    def deletion_variants_sql(col_name: str) -> str:
        return f"array_distinct(transform(sequence(0, length({col_name})), n -> left({col_name}, n) || substr({col_name}, n + 2)))"

    has_marker_sql = "tag RLIKE '^[$#@]'"
    exact_match_only = F.expr(has_marker_sql) | (F.length("tag") > max_match_length)
    tag_variants = F.when(exact_match_only, F.array("tag")).otherwise(
        F.expr(deletion_variants_sql("tag"))
    )
    entry_variants_df = allowed_df.selectExpr(
        "entry", f"explode({deletion_variants_sql('entry')}) AS variant"
    )
    return (
        tags.withColumn("spellings", tag_variants)
        .selectExpr(*tags.columns, "explode(spellings) AS variant")
        .join(entry_variants_df, "variant", "left")
        .withColumn("edits", F.levenshtein("tag", "entry"))
        .groupBy(*tags.columns)
        .agg(
            F.expr(
                f"min(struct(edits, entry)) FILTER (WHERE edits <= if({has_marker_sql}, 0, 1)) AS nearest"
            )
        )
        .selectExpr(
            *tags.columns, "coalesce(nearest.entry, tag) AS canonical", "nearest.edits"
        )
    )


def enforce_rules(
    labelled_posts: DataFrame, vocabulary: DataFrame, max_tags: int = MAX_TAGS
) -> DataFrame:
    """Validate and normalise a labeller's tags, returning the accepted ``tags`` and ``rejected`` tags per post_id.

    Tags are lower-cased. Banned and malformed tags are rejected, the rest are mapped to their canonical
    spelling, and the content's cashtags, hashtags and handles are added unless they are banned.
    Both arrays are deduplicated and sorted, or null if the input tags are null. Each distinct tag is
    validated once using joins, so the vocabulary can be any size.
    """
    labeller_tags = F.transform("tags", ascii_lower)
    extracted_tags = extract_tags(ascii_lower(F.coalesce("content", F.lit(""))))
    candidates_df = (
        labelled_posts.where("tags IS NOT NULL")
        .select(
            "post_id",
            F.size("tags").alias("given"),
            F.posexplode(F.concat(labeller_tags, extracted_tags)).alias("place", "tag"),
        )
        .selectExpr("post_id", "tag", "place < given AS is_given")
    )
    banned_df = vocabulary.where("kind = 'banned'")
    allowed_df = (
        candidates_df.select("tag")
        .distinct()
        .where(is_well_formed(F.col("tag")))
        .join(banned_df, "tag", "left_anti")
    )
    post_tags_df = (
        lookup_join(
            candidates_df, with_canonical_tag(allowed_df, vocabulary), ["tag"], "left"
        )
        .groupBy("post_id")
        .agg(
            F.expr(
                f"slice(sort_array(collect_set(canonical)), 1, {max_tags:d}) AS kept"
            ),
            F.expr(
                "sort_array(collect_set(tag) FILTER (WHERE is_given AND canonical IS NULL)) AS rejected"
            ),
        )
    )
    return labelled_posts.join(post_tags_df, "post_id", "left").selectExpr(
        "post_id",
        "if(tags IS NULL, NULL, coalesce(kept, array())) AS tags",
        "if(tags IS NULL, NULL, coalesce(rejected, array())) AS rejected",
    )


def compute_marker_recall(posts: DataFrame) -> DataFrame:
    """Compute recall per marker ($, # or @): the fraction of marked words in labelled posts found in their tags.

    The handle quoted by a repost is not required.
    """
    content = F.col("content")
    required_tags = F.array_except(
        extract_tags(ascii_lower(content)), F.array(extract_repost_handle(content))
    )
    return (
        posts.where("tags IS NOT NULL AND content IS NOT NULL")
        .select("tags", required_tags.alias("required"))
        .selectExpr(
            """inline(transform(array('#', '@', '$'), marker -> struct(
                   marker AS marker,
                   size(filter(required, tag -> startswith(tag, marker))) AS required,
                   size(filter(required, tag -> startswith(tag, marker) AND array_contains(tags, tag))) AS found)))"""
        )
        .where("required > 0")
        .groupBy("marker")
        .agg(
            F.expr("sum(required) AS required"),
            F.expr("sum(found) AS found"),
            F.expr("count_if(found < required) AS posts_missing"),
            F.expr("sum(found) / sum(required) AS recall"),
        )
    )


def _with_first_word_key(vocabulary: DataFrame) -> DataFrame:
    """Lower-case the entries and add their first word as the join ``key``, which is empty if there are no words."""
    lowercased_df = vocabulary.where("tag != ''").select(
        ascii_lower(F.col("tag")).alias("tag"), "kind"
    )
    return lowercased_df.withColumn(
        "key", F.regexp_extract("tag", f"{WORD_CHARACTER}+", 0)
    )


def _find_names_in_text(text: Column, entries: list[Row]) -> Column:
    """Return the entries that occur as whole words in the text, using a first-word index to prune candidates."""
    tags_by_key: dict[str, list[str]] = {"": []}
    for entry in sorted(set(entries)):
        tags_by_key.setdefault(entry.key, []).append(entry.tag)
    index = _typed_literal(tags_by_key, "map<string, array<string>>")
    # Keys contain only word characters, so they are safe to inline in SQL. Spark evaluates the IN list as a hash set.
    is_key = F.expr(f"word -> word IN ({', '.join(map(repr, tags_by_key))})")
    keys = F.array_distinct(
        F.array_append(F.call_function("filter", extract_words(text), is_key), "")
    )
    return F.flatten(
        F.transform(
            keys,
            lambda key: F.filter(
                index[key], lambda name: (name == key) | contains_whole_word(name, text)
            ),
        )
    )


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
