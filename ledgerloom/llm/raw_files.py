"""I/O for file formats that have no Spark reader. Spark lists the files and tasks stream them through Arrow.

If Arrow does not support the file system, Spark's ``binaryFile`` reader loads each file in full instead.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from ledgerloom.sources.files import HadoopFolder

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
CONTENT_COLUMN = "file_content"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` of the non-empty files in a directory or matching a glob pattern.

    If only Spark can access the file system, the result also includes ``file_content``. Each file must then fit in
    task memory and within Spark's 2 GB limit for a single value.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", col("content").alias(CONTENT_COLUMN))
    )
    try:
        resolve_filesystem(HadoopFolder(spark, path).uri)
    except (pa.ArrowException, OSError):
        return files
    return files.drop(CONTENT_COLUMN)


def has_content(files: DataFrame) -> bool:
    """Return whether a ``list_files`` result includes the binary content column."""
    return (CONTENT_COLUMN, "binary") in files.dtypes


def repartition_work(work_items: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive rows, which Spark would otherwise coalesce into one task based on size."""
    spark = work_items.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    # Hash the keys, or Spark would drop this shuffle in favour of an earlier one on them, which may be coalesced.
    return work_items.repartition(n_partitions, xxhash64(*keys))


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str, content: bytes | None = None) -> pa.NativeFile:
    """Open a file's raw bytes, from ``content`` if Spark has already read it and from ``path`` otherwise."""
    if content is not None:
        return pa.BufferReader(content)
    filesystem, file_path = resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. Temporary files left by failed tasks start with an underscore, so listings skip them."""
    filesystem, target_path = resolve_filesystem(path)
    temp_path = f"{dirname(target_path)}/_draft-{uuid4().hex}"
    filesystem.create_dir(dirname(target_path))
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, target_path)
