"""Finding and removing passages of a benchmark in training documents, with built-in functions only.

Texts are compared as words: runs of ASCII letters, digits and any non-ASCII characters, with A-Z
lowered. A *window* is a run of ``window_words`` consecutive words of a benchmark item; a shorter
item is one window. The windows' hashes are broadcast, so the corpus is read once and never shuffled.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.names import quoted
from tagrip.llm.documents import (
    document_join_condition,
    content_version,
    exclude_documents,
)
from tagrip.llm.positions import total_span_length, merge_spans, exclude_spans, span
from tagrip.sources.scratch import materialise

WINDOW_WORDS = 10
BROADCAST_BYTES = 128 << 20

# The ASCII characters other than letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_CHARACTER = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """For each document: doc_id, version, n_words, the ``spans`` of words inside windows, n_hit and item_ids.

    ``benchmark`` has the columns item_id and text. Every match of a hash is confirmed on the words.
    A benchmark whose windows exceed ``broadcast_bytes`` is cut into parts, with one scan for each.

    There is one row for each distinct doc_id and text, null included; ``version`` tells apart the
    texts of one id. Null and empty texts have no words, here and in the benchmark. An item without
    an id causes hits but is not listed. Other columns are ignored.
    """
    windows = materialise(
        _benchmark_ngrams(benchmark, window_words), "benchmark-windows"
    )
    row_bytes = (
        F.octet_length(F.array_join("window", ""))
        + 16 * (F.size("window") + F.size("item_ids"))
        + 96
    )
    parts = (windows.agg(F.sum(row_bytes)).first()[0] or 0) // broadcast_bytes + 1
    if parts == 1:
        hits = _scan(docs, windows)
    else:
        scans = (
            _scan(docs, windows.where(F.pmod("window_hash", F.lit(parts)) == part))
            for part in range(parts)
        )
        hits = reduce(
            DataFrame.unionByName,
            (materialise(scan, "benchmark-hits") for scan in scans),
        )
    per_document = hits.groupBy("doc_id", "version", "n_words").agg(
        merge_spans(F.collect_set("hit")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    return per_document.withColumn("n_hit", total_span_length("spans"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows whose text holds no window, unchanged; that includes null ids, null texts and repeats."""
    return exclude_documents(docs, _find_contaminated(docs, benchmark, window_words))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows, with each word inside a window cut from ``text`` along with the separators after it.

    Other texts, null ones included, and all other columns stay as they are.
    """
    found = _find_contaminated(docs, benchmark, window_words)
    text, spans = docs["text"], found["spans"]
    lead = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+[{_SEPARATORS}]*"), 0)
    rest = F.when(spans.isNull(), text).otherwise(
        F.concat(lead, F.array_join(exclude_spans(words, spans), ""))
    )
    columns = [
        rest.alias(name) if name == "text" else docs[quoted(name)]
        for name in docs.columns
    ]
    return docs.join(found, document_join_condition(docs, found), "left").select(
        *columns
    )


def _extract_words(text: str) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(f"{_WORD_CHARACTER}+"), 0)


def _benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct window with its hash and the items that hold it."""
    items = benchmark.select("item_id", _extract_words("text").alias("words")).where(
        "size(words) > 0"
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.withColumn("start", F.explode(starts)).groupBy(
        F.slice("words", "start", window_words).alias("window")
    )
    return windows.agg(F.collect_set("item_id").alias("item_ids")).withColumn(
        "window_hash", F.xxhash64("window")
    )


def _scan(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """A row for each occurrence of a window, and at least one for each document.

    A word is first looked up among the words that windows start with, which tells what lengths of
    window are worth hashing there. All of it is one generated loop, so no word list is ever copied.
    """
    openers = windows.groupBy(F.xxhash64(F.col("window")[0]).alias("opener"))
    lengths = openers.agg(F.collect_set(F.size("window")).alias("lengths"))
    first_place = F.coalesce("start", F.lit(0)) == 0
    here = F.slice("words", F.col("start") + 1, "length")

    places = (
        docs.select(
            "doc_id",
            content_version("text").alias("version"),
            _extract_words("text").alias("words"),
        )
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .join(F.broadcast(lengths), F.xxhash64("word") == F.col("opener"), "left")
        .select(
            "doc_id",
            "version",
            "words",
            "start",
            F.explode_outer("lengths").alias("length"),
        )
        .join(F.broadcast(windows), F.xxhash64(here) == F.col("window_hash"), "left")
        .where(F.col("window_hash").isNotNull() | first_place)
    )
    confirmed = here == F.col("window")
    return places.select(
        "doc_id",
        "version",
        F.size("words").cast("long").alias("n_words"),
        F.when(confirmed, span(F.col("start"), F.col("start") + F.col("length"))).alias(
            "hit"
        ),
        F.when(confirmed, F.col("item_ids")).alias("item_ids"),
    )


def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    overlaps = find_overlaps(docs, benchmark, window_words)
    return materialise(
        overlaps.where("size(spans) > 0").select("doc_id", "version", "spans"),
        "contaminated",
    )
