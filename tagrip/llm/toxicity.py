"""Score toxicity with a linear classifier trained by weak supervision.

1. Mine terms from the labelled texts, if there are any. Near-duplicates count once.
2. Match all terms and patterns against every text in one pass, and apply the labelling functions to that evidence.
3. Fit a label model on the votes for the whole corpus to learn the functions' accuracies and correlations.
4. Fit a logistic regression on the label model's posteriors. Its features include terms that no
   labelling function uses, so it can generalise beyond those functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.llm.documents import broadcast_if_small, content_version, exclude_documents
from tagrip.llm.label_model import LabelModel, fit_label_model
from tagrip.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tagrip.llm.near_duplicates import find_near_duplicates
from tagrip.llm.texts import apply_text_kernel, sanitise_text, small_batches
from tagrip.llm.toxic_terms import (
    EVIDENCE_SCHEMA,
    PATTERNS,
    WORD_LISTS,
    Evidence,
    pack_bits,
    unpack_bits,
    mine_terms,
)
from tagrip.llm.voters import LabellingFunctions
from tagrip.operators.joins import lookup_join
from tagrip.sources.scratch import materialise, materialise_summary

THRESHOLD = 0.5
MINING_ROWS = 20_000
TRAINING_ROWS = 50_000
TERM_PENALTY = 3.0
SUMMARY_PENALTY = 0.01
# Counts are normalised by word count plus this constant, so a single word cannot dominate a short text's score.
_DAMPING_WORDS = 100
# Each mining task shuffles its own vocabulary, so coalesce a sample spread over many files into fewer partitions.
_MINING_ROWS_PER_TASK = 2_500


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's terms and weights, with the labelling functions and label model used to train it."""

    terms: tuple[str, ...]
    voters: LabellingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def chances(self, evidence: Evidence) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            sigmoid(_build_features(evidence, self.voters).times(self.weights))
        )

    def score(self, text: Column | str) -> Column:
        """Return a column with the toxicity probability of each whole text. Null is treated as empty."""
        return apply_text_kernel(
            text,
            lambda: lambda texts: self.chances(Evidence.in_texts(texts, self.terms)),
            "double",
        )


@dataclass(frozen=True)
class ToxicityFit:
    """A fitted model and the materialised evidence for the documents it was fitted on."""

    model: ToxicityModel
    evidence: DataFrame

    def scores(self) -> DataFrame:
        """Return (doc_id, version, score) for each evidence row, without re-reading the texts."""
        model = self.model

        def score(evidence_array: pa.Array) -> pa.Array:
            return model.chances(Evidence.from_arrow(evidence_array))

        return self.evidence.select(
            "doc_id", "version", F.arrow_udf(score, "double")("evidence").alias("score")
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    word_lists: Mapping[str, Sequence[str]] = WORD_LISTS,
    mining_rows: int = MINING_ROWS,
    training_rows: int = TRAINING_ROWS,
) -> ToxicityFit:
    """Fit a toxicity model on documents (doc_id, text) and labels (doc_id, toxic), which may be partial or empty.

    Terms are mined from at most ``mining_rows`` labelled documents, and all labels are used to select terms
    for the labelling functions. The label model is fitted on every document. The classifier is fitted on every
    labelled document and at most ``training_rows`` unlabelled ones. Both samples are selected by hash.

    For term mining and selection, near-duplicates with the same label count as one document. They are
    deduplicated before sampling, so a heavily duplicated text cannot dominate the sample.

    Labels other than 0 and 1, or with a null id, are ignored, and conflicting labels resolve to toxic.
    Documents with a null id are unlabelled, duplicate rows otherwise count separately, null texts are treated
    as empty, and other columns are ignored. With no evidence of toxicity, the model scores every text as clean.
    """
    labels_df = (
        labels_df.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labels_df = materialise(labels_df, "toxic-labels")
    texts_df = docs_df.select(
        "doc_id",
        content_version("text").alias("version"),
        sanitise_text("text").alias("text"),
    )
    labelled_df = texts_df.join(broadcast_if_small(labels_df), "doc_id").select(
        _example_id(), "text", "toxic"
    )
    deduplicated_df = _deduplicate_examples(labelled_df)
    sample_ids_df = _hash_sample(deduplicated_df, F.xxhash64("example"), mining_rows)
    examples_df = labelled_df.join(F.broadcast(sample_ids_df), "example", "left_semi")
    seed_terms = [word for words in word_lists.values() for word in words]
    with small_batches(docs_df.sparkSession):
        mined_terms = mine_terms(
            _distinct_texts(examples_df).coalesce(
                max(1, mining_rows // _MINING_ROWS_PER_TASK)
            )
        )
    mined_terms = {
        term: strength
        for term, strength in mined_terms.items()
        if term not in seed_terms
    }
    terms = (*seed_terms, *mined_terms)

    evidence_col = apply_text_kernel(
        "text",
        lambda: lambda chunk: Evidence.in_texts(chunk, terms).to_arrow(),
        EVIDENCE_SCHEMA,
    )
    evidence_df = docs_df.select(
        "doc_id",
        content_version("text").alias("version"),
        evidence_col.alias("evidence"),
    )
    with small_batches(docs_df.sparkSession):
        evidence_df = materialise(
            lookup_join(evidence_df, labels_df, ["doc_id"], "left", narrow=True),
            "toxic-evidence",
        )

    list_sizes = {name: len(words) for name, words in word_lists.items()}
    labelled_evidence_df = (
        evidence_df.where("toxic IS NOT NULL")
        .select(_example_id(), "evidence", "toxic")
        .distinct()
    )
    labelled_evidence_df = materialise(
        labelled_evidence_df.join(deduplicated_df, "example", "left_semi"),
        "labelled-evidence",
    )
    labelling_fns = LabellingFunctions.choose(
        list_sizes, np.array([*mined_terms.values()]), labelled_evidence_df
    )
    label_model = _fit_label_model_on_votes(evidence_df, labelling_fns)

    training_set = _build_training_set(evidence_df, training_rows)
    evidence_array = training_set["evidence"].combine_chunks()
    labels = _to_label_array(training_set["toxic"])
    # Append an empty text labelled clean, so the fit is well defined even with no other rows.
    sample = Evidence.from_arrow(
        pa.concat_arrays(
            [evidence_array, Evidence.in_texts(pa.array([""]), terms).to_arrow()]
        )
    )
    labels = np.append(labels, 0)
    posteriors = np.where(
        np.isnan(labels), label_model.posterior(labelling_fns.votes(sample)), labels
    )
    features = _build_features(sample, labelling_fns)
    penalties = np.where(
        np.arange(features.shape[1]) < len(terms), TERM_PENALTY, SUMMARY_PENALTY
    )
    weights = fit_logistic(
        features, posteriors, penalties, np.append(training_set["count"].to_numpy(), 1)
    )
    return ToxicityFit(
        ToxicityModel(terms, labelling_fns, label_model, weights), evidence_df
    )


def drop_toxic(
    docs_df: DataFrame, fit: ToxicityFit, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. ``fit`` must have been fitted on ``docs_df``."""
    # Filtering on the score and also selecting it would evaluate the UDF twice, with two Python workers per task.
    rejected_df = materialise(
        fit.scores().where(F.col("score") >= threshold).drop("score"), "toxic-documents"
    )
    return exclude_documents(docs_df, rejected_df)


def _example_id() -> Column:
    """Build an id that distinguishes labelled texts even if they share a doc_id. Its lowest bit is the label."""
    return (
        F.shiftleft(F.xxhash64("doc_id", "version"), 1) + F.col("toxic").cast("long")
    ).alias("example")


def _deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Return one (example, toxic) row per label in each near-duplicate cluster."""
    clusters_df = find_near_duplicates(
        labelled_df.select(F.col("example").alias("doc_id"), "text")
    )
    canonical_df = clusters_df.groupBy(
        "component_id", F.expr("doc_id & 1").alias("toxic")
    ).agg(F.min("doc_id").alias("example"))
    return materialise(canonical_df.drop("component_id"), "labelled-originals")


def _distinct_texts(sample_df: DataFrame) -> DataFrame:
    """Deduplicate a bounded sample on (text, toxic), shuffling only the rows with a duplicate checksum."""
    checksum = F.xxhash64("text", "toxic").alias("checksum")
    sample_df = materialise(
        sample_df.select("text", "toxic", checksum), "labelled-texts"
    )
    duplicate_keys_df = F.broadcast(
        materialise_summary(
            sample_df.groupBy("checksum").count().where("count > 1"), "repeated-texts"
        )
    )
    unique_df, duplicates_df = (
        sample_df.join(duplicate_keys_df, "checksum", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicates_df.distinct()).drop("checksum")


def _hash_sample(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest hash. Pre-filtering stops each task from returning a full sample."""
    fraction = F.pmod(hash_col, F.lit(1 << 52)) / (1 << 52)
    return (
        df.where(fraction * df.count() < 2 * max_rows)
        .orderBy(fraction, "toxic")
        .limit(max_rows)
    )


def _build_training_set(evidence_df: DataFrame, max_unlabelled_rows: int) -> pa.Table:
    """Collect all labelled rows and a sample of the rest. Most match no term, so group identical rows with a count."""
    sample_df = _hash_sample(
        evidence_df.where("toxic IS NULL"),
        F.xxhash64("doc_id", "version"),
        max_unlabelled_rows,
    )
    counts_df = (
        evidence_df.where("toxic IS NOT NULL")
        .union(sample_df)
        .groupBy("evidence", "toxic")
        .count()
    )
    return (
        counts_df.withColumn("lot", F.xxhash64("evidence", "toxic"))
        .toArrow()
        .sort_by("lot")
    )


def _fit_label_model_on_votes(
    evidence_df: DataFrame, labelling_fns: LabellingFunctions
) -> LabelModel:
    """Fit the label model on counts of each vote combination.

    The number of combinations is bounded by the number of labelling functions, regardless of corpus size.
    """

    def pack_votes(evidence_array: pa.Array) -> pa.Array:
        return pa.array(
            pack_bits(labelling_fns.votes(Evidence.from_arrow(evidence_array)))
        )

    counts = (
        evidence_df.groupBy(
            F.arrow_udf(pack_votes, "long")("evidence").alias("votes"), "toxic"
        )
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    votes = unpack_bits(counts["votes"].to_numpy(), len(labelling_fns.names))
    return fit_label_model(
        votes, counts["count"].to_numpy(), _to_label_array(counts["toxic"])
    )


def _to_label_array(labels: pa.ChunkedArray) -> np.ndarray:
    return labels.cast(pa.float64()).fill_null(np.nan).to_numpy()


def _build_features(
    evidence: Evidence, labelling_fns: LabellingFunctions
) -> SparseMatrix:
    """Build the feature matrix: damped term frequencies, then an intercept, lexicon hit summaries and pattern flags."""
    n_texts = len(evidence.n_words)
    n_terms = len(labelling_fns.lexicon_of)
    length_norm = _DAMPING_WORDS / (evidence.n_words + _DAMPING_WORDS)
    hits = evidence.hits(labelling_fns.lexicon_of >= 0)
    text_indices = evidence.terms.owners()
    patterns = unpack_bits(evidence.patterns, len(PATTERNS))
    summaries = np.column_stack(
        [np.ones(n_texts), hits > 0, hits > 1, np.sqrt(hits * length_norm), patterns]
    )
    rows, columns = np.nonzero(summaries)
    return SparseMatrix(
        np.append(text_indices, rows),
        np.append(evidence.terms.values, n_terms + columns),
        np.append(
            np.sqrt(evidence.counts * length_norm[text_indices]),
            summaries[rows, columns],
        ),
        (n_texts, n_terms + summaries.shape[1]),
    )
