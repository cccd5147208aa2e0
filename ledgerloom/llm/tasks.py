"""Helpers for running NumPy and Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.files import HadoopFolder
from ledgerloom.sources.workspace import new_scratch_path

BATCH_BYTES = 4 * 2**20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def prepare_session(spark: SparkSession) -> None:
    """Make this library importable on the executors, and set the Arrow batch byte limit unless already configured."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            _ship_package(spark)
            _shipped_contexts.add(spark.sparkContext)


def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = HadoopFolder(spark, new_scratch_path(spark, "code"))
    archive_name = f"{package_dir.name}-tasks.zip"
    folder.add(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Requires an active session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into one or more consecutive slices, each holding at most ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    splits = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return map(slice, [0, *splits], [*splits, len(texts)])


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a scalar Arrow UDF from a function that takes Arrow arrays and returns one value per row."""
    prepare_session(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return arrow_udf(process_batch, return_type)
