"""Scheduler entry points for corpus jobs: take paths and scalar arguments, and produce datasets, files and models."""

import json

from pyspark.sql import DataFrame, SparkSession

from tagrip.llm import (
    decontamination,
    kneser_ney,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    token_files,
    toxicity,
    vector_search,
    warc,
)
from tagrip.llm.shingles import ShingleSimilarity
from tagrip.llm.tokenising import TOKENIZER_FILE
from tagrip.sources.model_files import load_model, save_model
from tagrip.sources.tables import read_table


def archive(
    spark: SparkSession, data_dir: str, folder: str, min_bytes: int = 0
) -> DataFrame:
    """Write the pages to a new folder as deduplicated WARC files."""
    return warc.write_archives(
        warc.pages_to_captures(read_table(spark, data_dir, "pages")), folder, min_bytes
    )


def rewrite_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0
) -> DataFrame:
    """Resolve revisit records in existing WARC files and write deduplicated archives to a new folder."""
    return warc.rewrite_archives(spark, source, target, min_bytes)


def redact(spark: SparkSession, data_dir: str, mask: str = "[SECRET]") -> DataFrame:
    """Return the documents with credentials masked."""
    return secret_scan.redact_secrets(read_table(spark, data_dir, "documents"), mask)


def train_quality(
    spark: SparkSession, data_dir: str, model_folder: str, order: int = kneser_ney.ORDER
) -> None:
    """Train and save a language model on the documents labelled as high quality."""
    training_docs = quality.filter_high_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    save_model(spark, kneser_ney.train(training_docs, order), model_folder)


def rate_quality(
    spark: SparkSession,
    data_dir: str,
    model_folder: str,
    kept_share: float = quality.KEEP_FRACTION,
) -> DataFrame:
    """Return each document's perplexity under a saved model and whether it passes the cutoff for its language."""
    model = load_model(spark, kneser_ney.KneserNeyModel, model_folder)
    return quality.rate_quality(
        read_table(spark, data_dir, "documents"), model, kept_share
    )


def train_toxicity(spark: SparkSession, data_dir: str, model_folder: str) -> None:
    """Train and save a toxicity classifier on the documents and their labels."""
    fit_result = toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    save_model(spark, fit_result.model, model_folder)


def drop_toxic(
    spark: SparkSession,
    data_dir: str,
    model_folder: str,
    threshold: float = toxicity.THRESHOLD,
) -> DataFrame:
    """Filter out toxic documents using a saved classifier, in one pass without a shuffle."""
    model = load_model(spark, toxicity.ToxicityModel, model_folder)
    return read_table(spark, data_dir, "documents").where(
        model.score("text") < threshold
    )


def deduplicate(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = ShingleSimilarity.shingle_words,
    percent: int = ShingleSimilarity.percent,
) -> DataFrame:
    """Deduplicate the documents, keeping one from each cluster of near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.drop_near_duplicates(
        docs, ShingleSimilarity(shingle_words, percent)
    )


def build_index(
    spark: SparkSession,
    data_dir: str,
    index_folder: str,
    target_recall: float = vector_search.TARGET_RECALL,
) -> None:
    """Build and save a vector index of all embeddings."""
    index = vector_search.build_index(
        read_table(spark, data_dir, "embeddings"), target_recall=target_recall
    )
    save_model(spark, index, index_folder)


def search_index(
    spark: SparkSession,
    data_dir: str,
    index_folder: str,
    k: int = vector_search.NEIGHBOURS,
) -> DataFrame:
    """Find each embedding's k nearest neighbours in a saved index, excluding those with the same id."""
    index = load_model(spark, vector_search.VectorIndex, index_folder)
    return vector_search.search(index, read_table(spark, data_dir, "embeddings"), k)


def cut_benchmark(
    spark: SparkSession, data_dir: str, window_words: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Return the documents with benchmark passages removed."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.remove_contaminated_spans(docs, benchmark, window_words)


def mix(
    spark: SparkSession,
    data_dir: str,
    weights: str,
    block_length: int = mixing.BLOCK_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Mix sources into blocks of words by shard and slot, using a JSON object of per-source weights."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = mixing.mix_sources(
        docs, json.loads(weights), block_length=block_length, seed=seed
    )
    return mixing.block_tokens(mix_plan, docs)


def encode(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    tokenizer_file: str = TOKENIZER_FILE,
) -> DataFrame:
    """Write the documents to a new folder as entropy-coded token ids."""
    return token_files.write_token_files(
        read_table(spark, data_dir, "documents"), folder, tokenizer_file
    )


def decode(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's token ids from a folder of token files."""
    return token_files.read_token_files(spark, folder)
