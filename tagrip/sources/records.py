"""Helpers for small job metadata records, such as counts and timings."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Convert a few records to a single-partition DataFrame. Unlike createDataFrame, this needs no Python worker."""
    json_literal = F.lit(json.dumps(list(records), default=str))
    return spark.range(1, numPartitions=1).select(
        F.inline(
            F.from_json(json_literal, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
        )
    )
