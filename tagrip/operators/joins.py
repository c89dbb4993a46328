"""Joins that tolerate key skew on the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagrip.functions.names import quoted

_KEY_HASH = "_key_hash"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    narrow: bool = False,
) -> DataFrame:
    """Join ``df`` with a lookup table that has one or a few rows per key.

    Adaptive query execution broadcasts ``lookup`` if its runtime size allows, and otherwise splits
    skewed partitions. It cannot split a join that shares its shuffle with an aggregation on the
    same keys, which is the usual case here. Adding the keys' hash as an extra join key gives the
    join its own shuffles. ``narrow`` keeps only one bit of that hash, for rows so narrow that eight
    extra incompressible bytes would significantly increase the shuffle size.
    """
    key_hash = F.xxhash64(*map(quoted, keys))
    if narrow:
        key_hash = key_hash.bitwiseAND(1)
    joined = df.withColumn(_KEY_HASH, key_hash).join(
        lookup.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def filter_by_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in ``batch``. A min/max filter on the key enables data skipping."""
    key_type = df.schema[key].dataType
    bounds = batch.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    in_range = F.col(key).between(*(F.lit(bound).cast(key_type) for bound in bounds))
    return lookup_join(
        df.where(in_range), batch.select(key).distinct(), [key], "left_semi"
    )
