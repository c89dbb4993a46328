"""Streaming upserts from a feed that may contain out-of-order and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tagrip.functions.clock import utc_now
from tagrip.jobs.token_tables import QUOTE_COLUMNS
from tagrip.operators.conform import conform_to_schema
from tagrip.operators.merge import has_complete_key
from tagrip.sources.stored_table import VersionedTable
from tagrip.streaming.standing_job import StreamingJob


class FeedUpserter(StreamingJob):
    """Upserts a feed into ``table`` as if its rows arrived in ascending ``sequence_column`` order.

    The table is initialised from the Parquet data at ``initial``. For each key, ``overwrite`` columns
    take the value with the highest sequence number, and ``overwrite_unless_null`` columns take the
    non-null value with the highest. Other columns keep their initial value or, for a new key, take the
    value with the lowest sequence number. Rows with a null in any key column are dropped. The table tracks
    the sequence number of each value, so a late or replayed row can never overwrite a newer one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial: str,
        keys: Sequence[str],
        sequence_column: str,
        overwrite: Sequence[str],
        overwrite_unless_null: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        self.keys = list(keys)
        self.order = sequence_column
        self._first = f"first_{sequence_column}"
        self._last = f"last_{sequence_column}"
        self._overwrite = list(overwrite)
        self._known = {
            name: f"{name}_{sequence_column}" for name in overwrite_unless_null
        }
        self._origins = [self._first, self._last, *self._known.values()]
        sequence_fields = [StructField(name, LongType()) for name in self._origins]
        self.table = VersionedTable(spark, f"{self.folder}/table").adopt(
            initial, sequence_fields
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        columns_to_keep = {*self.table.version().schema.names, self.order}
        return stream_df.where(has_complete_key(self.keys)).select(
            *(name for name in stream_df.columns if name in columns_to_keep)
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.lacks(self.table, batch_id):
            return
        sequenced_df = batch_df.withColumns(
            dict.fromkeys(self._origins, F.col(self.order))
        )
        updates_df = conform_to_schema(
            sequenced_df, self.table.version().schema, load_time=utc_now()
        )
        self.table.patch(
            lambda target_df: target_df.join(
                updates_df.select(*self.keys).distinct(), self.keys, "left_semi"
            ),
            lambda target_df: self._winners(target_df.unionByName(updates_df)),
            **self.receipt(self.table, batch_id),
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        """Merge the rows for each key into one. Initial values have a null sequence number, which sorts first."""
        insert_only_columns = [
            name
            for name in df.columns
            if name not in (*self.keys, *self._origins, *self._overwrite, *self._known)
        ]
        agg_exprs = [
            F.min(F.struct(self._first, *insert_only_columns)),
            F.max(F.struct(self._last, *self._overwrite)),
            *(
                F.max(F.when(F.isnotnull(name), F.struct(sequence_column, name)))
                for name, sequence_column in self._known.items()
            ),
        ]
        aggregated_df = df.groupBy(*self.keys).agg(
            *(expr.alias(f"_pick{index}") for index, expr in enumerate(agg_exprs))
        )
        return aggregated_df.select(
            *self.keys, *(f"_pick{index}.*" for index in range(len(agg_exprs)))
        )


def create_token_upserter(
    spark: SparkSession, folder: str, initial: str
) -> FeedUpserter:
    """Create a job that upserts the latest quote and latest non-null category from the token feed into a token table."""
    return FeedUpserter(
        spark,
        folder,
        initial,
        ["token_id"],
        "feed_id",
        QUOTE_COLUMNS,
        overwrite_unless_null=["category"],
    )
