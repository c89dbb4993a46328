"""Per-tag post digests and extractive summaries that need no language model."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagrip.functions.clock import (
    TimestampLike,
    time_bucket_index,
    format_timestamp,
    in_lookback_window,
)
from tagrip.functions.text import (
    ascii_lower,
    format_nullable,
    strip_whitespace,
    extract_words,
)
from tagrip.operators.joins import lookup_join
from tagrip.operators.posts.tags import get_latest_mention_per_text, explode_mentions
from tagrip.operators.posts.trending import NICHE_WINDOW
from tagrip.operators.running_totals import with_start_offsets
from tagrip.sources.scratch import materialise

_SLICE_WIDTH = timedelta(minutes=1)
# A term is common if it accounts for at least 1/N of all (document, term) pairs, so at most N terms can be common.
_COMMON_TERMS = 100_000


def digest_entries(
    posts: DataFrame, tags: DataFrame, base_time: TimestampLike
) -> DataFrame:
    """Return one row per selected tag and distinct text posted in the three days before ``base_time``.

    Other tags and duplicates are removed before any list is collected. Use these rows directly
    if a single tag's distinct texts might not fit in one value.
    """
    recent = posts.where(in_lookback_window("posted_at", base_time, NICHE_WINDOW))
    mentions = lookup_join(
        explode_mentions(recent, "content", "author", "posted_at"),
        tags.select("tag"),
        ["tag"],
        "left_semi",
    )
    return get_latest_mention_per_text(mentions)


def build_digest_lists(entries: DataFrame) -> DataFrame:
    """Return one row per tag with the parallel arrays ``posts``, ``users`` and ``post_dates``, oldest first."""
    return _collect_sorted_entries(entries).selectExpr(
        "tag",
        "entries.content AS posts",
        "entries.author AS users",
        "entries.posted_at AS post_dates",
    )


def build_digest_texts(entries: DataFrame) -> DataFrame:
    """Return one row per tag with a '- [time] author: content' line for each entry, oldest first."""
    digest = F.array_join(F.transform("entries", _format_line), "")
    return _collect_sorted_entries(entries).select(
        "tag", F.expr("bigint(size(entries)) AS post_count"), digest.alias("digest")
    )


def build_digest_chunks(entries: DataFrame, max_chars: int) -> DataFrame:
    """Split each tag's digest into consecutive chunks of at most ``max_chars`` characters.

    Returns ``tag``, ``part`` (numbered from 0) and ``text``. No step holds a whole digest in memory.
    Chunks end on line boundaries, unless a line is longer than half of ``max_chars``.
    """
    half_size = max_chars // 2
    entry = F.struct("posted_at", "content", "author")
    lines = entries.select(
        "tag",
        entry.alias("entry"),
        time_bucket_index(F.col("posted_at"), _SLICE_WIDTH).alias("slice_no"),
    )
    fragments = (
        lines.withColumn("line", _format_line(F.col("entry")))
        .withColumn(
            "line_no",
            F.row_number().over(Window.partitionBy("tag", "slice_no").orderBy("entry")),
        )
        .withColumn(
            "place", F.expr(f"explode(sequence(1, length(line), {half_size:d}))")
        )
        .selectExpr(
            "tag",
            "slice_no",
            "line_no",
            "place",
            f"substr(line, place, {half_size:d}) AS piece",
        )
        .withColumn("size", F.length("piece"))
    )
    with_offsets = with_start_offsets(
        materialise(fragments, "digest-pieces"),
        "size",
        ["tag"],
        "slice_no",
        ["line_no", "place"],
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "piece")))["piece"], ""
    )
    return with_offsets.groupBy("tag", F.expr(f"start DIV {half_size:d} AS part")).agg(
        text.alias("text")
    )


def build_extractive_summaries(posts: DataFrame) -> DataFrame:
    """Return each tag's distinct text count and the text with the highest total TF-IDF weight."""
    # Terms reference their text by ID and tags by hash, so the text is not copied for every term and tag.
    texts = posts.where("content IS NOT NULL")
    text_id = F.expr("unhex(sha2(content, 224)) AS text_id")
    documents = (
        texts.select("content")
        .distinct()
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    documents = materialise(documents, "distinct-texts")

    weighted = documents.join(
        _compute_tfidf_weights(documents), "text_no", "left"
    ).fillna({"weight": 0.0})
    ranked = weighted.select(
        text_id,
        F.expr("struct(-round(weight, 6) AS lightness, content, weight) AS document"),
    )
    return (
        lookup_join(
            explode_mentions(texts, text_id).distinct(),
            ranked,
            ["text_id"],
            narrow=True,
        )
        .groupBy("tag")
        .agg(F.expr("count(*) AS document_count"), F.expr("min(document) AS best"))
        .select(
            "tag",
            "document_count",
            "best.weight",
            strip_whitespace(F.col("best.content")).alias("summary"),
        )
    )


def _compute_tfidf_weights(documents: DataFrame) -> DataFrame:
    """Compute the total TF-IDF ``weight`` of each document (text_no, content) that has at least one term.

    Common terms account for most occurrences, so they are broadcast and summed map-side. Only rare terms
    are shuffled to join with the rest of the vocabulary, which may be arbitrarily large.
    """
    terms = extract_words(ascii_lower(F.col("content")))

    # Add an empty sentinel term to every document, so its document frequency is the total document count.
    doc_terms = documents.select(
        F.explode(F.array_append(F.array_distinct(terms), "")).alias("term")
    )
    doc_freqs = materialise(doc_terms.groupBy("term").count(), "term-holders")
    document_count, pair_count = doc_freqs.agg(F.max("count"), F.sum("count")).first()
    idf = F.ln(F.lit(document_count) / F.col("count")).alias("rarity")
    is_common = F.col("count") >= F.lit(pair_count) / _COMMON_TERMS
    common_idf, rare_idf = (
        doc_freqs.where(condition).select("term", idf)
        for condition in (is_common, ~is_common)
    )

    occurrences = documents.select("text_no", F.explode(terms).alias("term"))
    common_scores = occurrences.join(F.broadcast(common_idf), "term")
    rare_scores = lookup_join(
        occurrences.join(F.broadcast(common_idf), "term", "left_anti"),
        rare_idf,
        ["term"],
        narrow=True,
    )
    return (
        common_scores.unionByName(rare_scores)
        .groupBy("text_no")
        .agg(F.expr("sum(rarity) AS weight"))
    )


def _format_line(entry: Column) -> Column:
    author = format_nullable(entry["author"])
    content = format_nullable(entry["content"])
    return F.format_string(
        "- [%s] %s: %s\n", format_timestamp(entry["posted_at"]), author, content
    )


def _collect_sorted_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("tag").agg(
        F.expr(
            "sort_array(collect_list(struct(posted_at, content, author))) AS entries"
        )
    )
