"""A commit log of small, sequentially numbered JSON records on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class RecordExistsError(RuntimeError):
    """Raised when another writer has already committed a record with the same sequence number."""


class Journal:
    """An append-only log whose records are written atomically and never overwritten or deleted.

    Like Spark's streaming checkpoints, it relies on a rename that fails if the destination exists.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_of = self._hadoop.Path
        self._files = self._path_of(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.folder = self._files.makeQualified(self._path_of(folder)).toString()

    def latest(self) -> int:
        """Return the latest sequence number, or 0 if empty. Uses exponential search to avoid a directory listing."""
        low, high = 0, 1
        while self._exists(high):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._exists(mid) else (low, mid)
        return low

    def read(self, seq_num: int) -> dict[str, Any]:
        stream = self._files.open(self._path(seq_num))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, seq_num: int, record: dict[str, Any]) -> None:
        """Atomically write record ``seq_num``, raising RecordExistsError if it already exists."""
        temp_path = self._path_of(f"{self.folder}/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(record).encode()))
        finally:
            stream.close()
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        no_overwrite_options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 0
        )
        try:
            file_context.rename(temp_path, self._path(seq_num), no_overwrite_options)
        except Py4JJavaError as error:
            if self._exists(seq_num):
                raise RecordExistsError(
                    f"record {seq_num} of {self.folder} was written by someone else"
                ) from error
            raise

    def stamp(self, seq_num: int, mtime: float) -> None:
        """Set a record's modification time, in seconds since the epoch."""
        self._files.setTimes(self._path(seq_num), int(mtime * 1000), -1)

    def stamped_at(self, seq_num: int) -> float:
        return (
            self._files.getFileStatus(self._path(seq_num)).getModificationTime() / 1000
        )

    def _exists(self, seq_num: int) -> bool:
        return self._files.exists(self._path(seq_num))

    def _path(self, seq_num: int):
        return self._path_of(f"{self.folder}/{seq_num:010d}.json")
