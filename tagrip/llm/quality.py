"""Filter documents for quality by their perplexity under a language model trained on trusted text."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagrip.llm.documents import filter_by_doc_ids
from tagrip.llm.kneser_ney import KneserNeyModel, compute_perplexities
from tagrip.sources.scratch import materialise

KEEP_FRACTION = 0.9
# Bin width for log perplexity. Binning bounds the distinct values per language regardless of corpus size.
GRID_STEP = 0.002


def filter_high_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that have at least one row in ``labels`` (doc_id, quality) with quality 1."""
    return filter_by_doc_ids(docs, labels.where("quality = 1"))


def rate_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    keep_fraction: float = KEEP_FRACTION,
    fraction_by_language: Mapping[str, float] | None = None,
) -> DataFrame:
    """Score each row, returning doc_id, lang, n_symbols, perplexity, its language's threshold and a ``keep`` flag.

    Perplexities are not comparable across languages, so each language has its own threshold: the lowest
    bin edge that keeps at least the configured fraction of its documents. Ties are kept together.

    Rows with a null language form one group. Null ids, null and empty texts and duplicate rows are
    scored and counted like any other row. Other columns are ignored.
    """
    target_fraction = F.lit(keep_fraction)
    for language, language_fraction in (fraction_by_language or {}).items():
        target_fraction = F.when(
            F.col("lang") == language, language_fraction
        ).otherwise(target_fraction)
    if not all(
        0 < value <= 1
        for value in (keep_fraction, *(fraction_by_language or {}).values())
    ):
        raise ValueError("shares must be above 0 and at most 1")

    scored = materialise(compute_perplexities(docs, model), "perplexities")
    scored = scored.withColumn("step", F.ceil(F.log("perplexity") / GRID_STEP))
    language = Window.partitionBy("lang")
    meets_target = (
        F.sum("count").over(language.orderBy("step")) / F.sum("count").over(language)
        >= target_fraction
    )
    eligible_bins = (
        scored.groupBy("lang", "step")
        .count()
        .withColumn("reached", meets_target)
        .where("reached")
    )
    thresholds = materialise(
        eligible_bins.groupBy(F.col("lang").alias("of")).agg(
            F.min("step").alias("limit")
        ),
        "thresholds",
    )
    return scored.join(thresholds, F.col("lang").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "lang",
        "n_symbols",
        "perplexity",
        F.exp(F.col("limit") * GRID_STEP).alias("threshold"),
        (F.col("step") <= F.col("limit")).alias("keep"),
    )
