"""Named queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrip.llm import kneser_ney
from tagrip.llm.decontamination import find_overlaps
from tagrip.llm.mixing import mix_sources, repeating_weights, count_sampled_tokens
from tagrip.llm.near_duplicates import find_near_duplicates
from tagrip.llm.quality import KEEP_FRACTION, filter_high_quality, rate_quality
from tagrip.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tagrip.llm.shingles import ShingleSimilarity
from tagrip.llm.token_counts import count_tokens
from tagrip.llm.token_files import read_token_files, write_token_files
from tagrip.llm.toxicity import THRESHOLD, fit_toxicity
from tagrip.llm.vector_search import NEIGHBOURS, build_index, search
from tagrip.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tagrip.sources.scratch import materialise, new_scratch_path
from tagrip.sources.tables import read_table

SOURCE_WEIGHTS = repeating_weights(1, 2, 3)


def archived_pages(spark: SparkSession, data_dir: str, min_bytes: int = 0) -> DataFrame:
    """Round-trip pages through deduplicated WARC files, returning a response or revisit record for each."""
    folder = new_scratch_path(spark, "archives")
    write_archives(
        pages_to_captures(read_table(spark, data_dir, "pages")), folder, min_bytes
    )
    headers = materialise(
        read_archives(spark, folder, headers_only=True), "archive-headers"
    )
    return resolve_revisits(headers).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(
    spark: SparkSession, data_dir: str, kept_share: float = KEEP_FRACTION
) -> DataFrame:
    """Score perplexity with a model trained on high-quality documents, and flag those that pass per language."""
    docs = read_table(spark, data_dir, "documents")
    training_docs = filter_high_quality(docs, read_table(spark, data_dir, "labels"))
    return rate_quality(docs, kneser_ney.train(training_docs), kept_share)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's secrets: counts and a digest of the known-pattern matches, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the benchmark items they match."""
    overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 1, 2, 3."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, seed=seed
    )
    return count_sampled_tokens(mix).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS, every: int = 100
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of each one whose id is a multiple of ``every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors, k=k), vectors.where(F.col("vec_id") % every == 0), k
    ).drop("partition")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip token ids through entropy-coded files, returning each document's offset, length and checksum."""
    folder = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        ShingleSimilarity(shingle_words, percent),
    )


def token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length ``limit``."""
    return count_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = (
        fit_toxicity(docs, labels.where(~held_out))
        .scores()
        .select("doc_id", held_out.alias("held_out"), "score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
