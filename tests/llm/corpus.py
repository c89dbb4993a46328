"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "size start end version words word window spans rank count key block shard score toxic evidence shingles "
    "component stretch epoch perplexity keep n_tokens secrets origin partition original _place"
).split() + ["a.b"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "two words",
    "\x00 nul\x00 inside \x1c\x1f separators",
    "no break\u0085next line　wide",
    "ÉCOLE école İstanbul ΟΔΥΣΣΕΥΣ ß ſ K",
    "😀 emoji 👩‍👩‍👧 and 漢字かな交じり文",
    "it's 'S we'LL 12,345.6 <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi re tu sen dor al en is"
) -> str:
    """Generate a text of random words, each with one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) tuples, adding ``CONFLICTING_COLUMNS`` by default."""
    docs = spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)
    return (
        docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else docs
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
