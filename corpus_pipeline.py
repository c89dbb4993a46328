"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and tokenise raw documents.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory that also contains the
``labels`` and ``benchmark`` tables. All but the last stage preserve the columns of ``docs``, including extra ones.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagrip.llm.decontamination import drop_contaminated
from tagrip.llm.mixing import mix_sources, mixed_documents
from tagrip.llm.near_duplicates import drop_near_duplicates
from tagrip.llm.queries import SOURCE_WEIGHTS
from tagrip.llm.token_files import read_token_files, write_token_files
from tagrip.llm.toxicity import drop_toxic, fit_toxicity
from tagrip.sources.scratch import materialise, new_scratch_path
from tagrip.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a weakly supervised classifier. Null texts, null ids and duplicates are kept."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id of each group that shares 80% of its five-word shingles.

    Texts with no words are all kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null texts, null ids and duplicates are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights; a document may be repeated, cut at a block boundary or dropped.

    Texts with no words and rows with a null id are dropped, and duplicate ids count once.
    """
    mixed_df = mixed_documents(mix_sources(docs, SOURCE_WEIGHTS), docs)
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids for every row, including duplicates, and return a manifest read back from ``folder``.

    A null text is encoded as just the end-of-text token, and rows with a null id are written last.
    """
    output_dir = new_scratch_path(spark, "training-tokens")
    write_token_files(docs, output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        F.lit(output_dir).alias("folder"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each stage's output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
