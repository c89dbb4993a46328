"""A versioned Parquet table with atomic commits."""

import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tagrip.sources.journal import Journal

Transform = Callable[[DataFrame], DataFrame]

ROWS_PER_FILE = 2_000_000

# Compact appended directories into one after this many consecutive appends to keep the path list short.
LOOSE_APPENDS = 100


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot: its schema, Parquet paths and commit metadata (``notes``)."""

    number: int
    schema: StructType
    paths: list[str]
    notes: dict[str, Any]
    loose_appends: int = 0


class VersionedTable:
    """A table that writes data files first, then publishes them as a new version with one commit record.

    A failed write leaves the previous version readable. Concurrency control is optimistic: if two
    writers start from the same version, the second fails with RecordExistsError instead of
    overwriting the first. Commit metadata (``notes``) is committed atomically with the data, which
    lets a streaming job track its last processed batch.

    Every write returns the rows it wrote. Extra columns, such as a change-type flag, are available
    in that result but are never added to the table schema.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Journal(spark, f"{path}/versions")
        self._data_folder = self._versions.folder.removesuffix("versions") + "data"
        self._last_read: TableVersion | None = None

    def exists(self) -> bool:
        return self._versions.latest() > 0

    def create(self, schema: StructType | str) -> Self:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._record(
                TableVersion(
                    1,
                    StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                    [],
                    {},
                )
            )
        return self

    def create_from(self, rows: DataFrame) -> Self:
        """Create the table from ``rows`` if it does not already exist."""
        if not self.exists():
            self._record(TableVersion(1, rows.schema, [self._write(rows)], {}))
        return self

    def adopt(
        self, parquet_path: str, extra_fields: Iterable[StructField] = ()
    ) -> Self:
        """Create the table from existing Parquet data if it does not already exist.

        Source files are referenced in place and never modified. Only partitioned data is copied,
        because its files lack the partition columns. Columns in ``extra_fields`` are initially null.
        """
        if not self.exists():
            source_df = self.spark.read.parquet(parquet_path)
            files = _list_input_files(source_df)
            is_partitioned = any("=" in file.split("/")[-2] for file in files)
            schema = StructType([*source_df.schema, *extra_fields])
            self._record(
                TableVersion(
                    1, schema, [self._write(source_df)] if is_partitioned else files, {}
                )
            )
        return self

    def version(self) -> TableVersion:
        latest_version = self._versions.latest()
        if not latest_version:
            raise FileNotFoundError(f"no stored table at {self.path}")
        if not self._last_read or self._last_read.number != latest_version:
            record = self._versions.read(latest_version)
            self._last_read = TableVersion(
                **record | {"schema": StructType.fromJson(record["schema"])}
            )
        return self._last_read

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later commits."""
        snapshot = self.version()
        return self._scan(snapshot.schema, snapshot.paths)

    def located(self) -> DataFrame:
        """Return the current rows with their file path in ``_file``, as ``patch`` passes them to its filter."""
        snapshot = self.version()
        file_path_col = (
            F.col("_metadata.file_path")
            if snapshot.paths
            else F.lit(None).cast("string")
        )
        return self._scan(snapshot.schema, snapshot.paths).withColumn(
            "_file", file_path_col
        )

    def untouched(self) -> DataFrame:
        """Return the current rows, excluding those produced by the last write."""
        snapshot = self.version()
        return self._scan(snapshot.schema, snapshot.paths[:-1])

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Append rows without reading the existing data."""
        return self._append(self.version(), rows, notes)

    def extend(self, transform: Transform, **notes: Any) -> DataFrame:
        """Append the rows that ``transform`` derives from the existing data."""
        snapshot = self.version()
        return self._append(
            snapshot, transform(self._scan(snapshot.schema, snapshot.paths)), notes
        )

    def rewrite(self, transform: Transform, **notes: Any) -> DataFrame:
        """Overwrite the table with the result of applying ``transform`` to the existing data."""
        snapshot = self.version()
        return self._commit(
            snapshot, [], transform(self._scan(snapshot.schema, snapshot.paths)), notes
        )

    def patch(
        self, row_filter: Transform, transform: Transform, **notes: Any
    ) -> DataFrame:
        """Rewrite only the files that contain rows matching ``row_filter`` (copy-on-write).

        Write volume scales with the size of the change rather than the size of the table. A
        single-file table is rewritten without evaluating the filter.
        """
        snapshot = self.version()
        current_df = self._scan(snapshot.schema, snapshot.paths)
        files = _list_input_files(current_df)
        affected_files = set(files)
        if len(files) > 1:
            matched_df = row_filter(
                current_df.withColumn("_file", F.col("_metadata.file_path"))
            )
            affected_files = {
                _normalize_file_uri(row[0])
                for row in matched_df.select("_file").distinct().collect()
            }
        updated_df = transform(self._scan(snapshot.schema, sorted(affected_files)))
        if not affected_files:
            return self._append(snapshot, updated_df, notes)
        return self._commit(
            snapshot,
            [file for file in files if file not in affected_files],
            updated_df,
            notes,
        )

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
        )

    def _write(self, rows: DataFrame) -> str:
        output_path = f"{self._data_folder}/{uuid.uuid4().hex}"
        rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(output_path)
        return output_path

    def _append(
        self, snapshot: TableVersion, rows: DataFrame, notes: dict[str, Any]
    ) -> DataFrame:
        num_uncompacted = snapshot.loose_appends
        if num_uncompacted < LOOSE_APPENDS:
            return self._commit(
                snapshot, snapshot.paths, rows, notes, num_uncompacted + 1
            )
        compacted_path = self._write(
            self._scan(snapshot.schema, snapshot.paths[-num_uncompacted:])
        )
        return self._commit(
            snapshot,
            [*snapshot.paths[:-num_uncompacted], compacted_path],
            rows,
            notes,
            1,
        )

    def _commit(
        self,
        snapshot: TableVersion,
        retained_paths: list[str],
        rows: DataFrame,
        notes: dict[str, Any],
        num_uncompacted: int = 0,
    ) -> DataFrame:
        if missing_columns := [
            name for name in snapshot.schema.names if name not in rows.columns
        ]:
            raise ValueError(f"rows for {self.path} lack the columns {missing_columns}")
        schema = StructType(
            [
                *snapshot.schema,
                *(
                    field
                    for field in rows.schema
                    if field.name not in snapshot.schema.names
                ),
            ]
        )
        output_path = self._write(rows.to(schema))
        self._record(
            TableVersion(
                snapshot.number + 1,
                snapshot.schema,
                [*retained_paths, output_path],
                snapshot.notes | notes,
                num_uncompacted,
            )
        )
        return self._scan(schema, [output_path])

    def _record(self, version: TableVersion) -> None:
        self._versions.add(
            version.number,
            vars(version) | {"schema": version.schema.toNullable().jsonValue()},
        )


def _list_input_files(rows: DataFrame) -> list[str]:
    return sorted(_normalize_file_uri(uri) for uri in rows.inputFiles())


def _normalize_file_uri(uri: str) -> str:
    """Convert a URI as Spark reports it ('file:/a%20b' or 'file:///a%20b') to the form it reads ('file:/a b')."""
    return unquote(uri.replace(":///", ":/", 1))
