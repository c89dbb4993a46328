"""Read and write binary files in shared storage from Spark tasks, using Arrow file systems.

A file only appears under its final name once it is complete. File names are derived from the rows,
so a retried task produces the same files instead of creating duplicates.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Resolve a path as Spark would, returning a fully qualified URI that is consistent across nodes."""
    fs, path = _hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified URI. Raise FileExistsError if it already exists."""
    fs, path = _hadoop_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(f"{folder} exists already")
    fs.mkdirs(path)
    return resolve_uri(spark, folder)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``uri`` of each matching file in a folder, with partitions balanced by file size."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files_df.select(F.col("_metadata.file_path").alias("uri"))


@contextmanager
def publishing(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temporary file, and rename it to ``name`` if the block exits without an error."""
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
