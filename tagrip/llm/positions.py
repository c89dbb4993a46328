"""Column expressions for spans of positions within a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return _bind_once(
        F.struct(
            *(
                F.sort_array(spans[field]).alias(f"{field}s")
                for field in ("start", "end")
            )
        ),
        merge,
    )


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of an array of spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def slice_by_span(items: Column, bounds: Column) -> Column:
    """Return the array elements within the span ``bounds``."""
    return F.slice(
        items,
        (bounds["start"] + 1).cast("int"),
        (bounds["end"] - bounds["start"]).cast("int"),
    )


def exclude_spans(items: Column, merged_spans: Column) -> Column:
    """Return the array elements outside all of the given spans, which must already be merged."""

    def collect_gaps(elements: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(merged_spans["end"], 0),
            F.array_append(merged_spans["start"], F.size(elements)),
            span,
        )
        return F.flatten(F.transform(gaps, lambda gap: slice_by_span(elements, gap)))

    return _bind_once(items, collect_gaps)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), func)[0]
