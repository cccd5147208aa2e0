"""Helpers for training small models on bounded samples of labelled documents."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from ledgerloom.llm.tasks import arrow_schema, prepare_session

Fitted = TypeVar("Fitted")


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of rows and text bytes to load into a single process for training."""

    rows: int = 20_000
    text_bytes: int = 32 * 2**20


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for membership in ``fold``. Uses the CRC-32 of the id string, so any system can reproduce it."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def sample_labelled_rows(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: SampleLimit,
    *extra_cols: Column,
) -> DataFrame:
    """Sample full documents up to ``limit``, selecting them in order of ``draw``, a hash of the id.

    Returns ``doc_id``, ``text``, the ``extra_cols``, a boolean ``label`` and ``draw``. Null ids and labels other than
    0 and 1 are ignored. Duplicate ids are merged by taking the maximum label and text. Texts that individually exceed
    the byte limit are skipped.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1)).select(
        "doc_id", (col(label_col) == 1).alias("label")
    )
    sizes = docs.select("doc_id", coalesce(octet_length("text"), lit(0)).alias("size"))
    candidates = (
        sizes.join(valid_labels, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("size").alias("size"), F.max("label").alias("label"))
    )
    candidates = candidates.filter(col("size") <= limit.text_bytes).withColumn(
        "draw", xxhash64("doc_id")
    )
    selected = (
        candidates.orderBy("draw")
        .limit(limit.rows)
        .withColumn("so_far", F.sum("size").over(Window.orderBy("draw")))
    )
    selected = selected.filter(col("so_far") <= limit.text_bytes)

    content = docs.select(
        "doc_id",
        struct(coalesce("text", lit("")).alias("text"), *extra_cols).alias("content"),
    )
    sample = content.join(broadcast(selected), "doc_id").groupBy(
        "doc_id", "draw", "label"
    )
    return sample.agg(F.max("content").alias("content")).select(
        "doc_id", "content.*", "label", "draw"
    )


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: SampleLimit,
    *extra_cols: Column,
) -> pa.Table:
    """Collect the output of ``sample_labelled_rows`` to the driver as an Arrow table, sorted by ``draw``."""
    return (
        sample_labelled_rows(docs, labels, label_col, limit, *extra_cols)
        .toArrow()
        .sort_by("draw")
        .drop_columns("draw")
    )


def fit_on_executor(sample: DataFrame, fit: Callable[[pa.Table], Fitted]) -> Fitted:
    """Run ``fit`` on one executor over ``sample_labelled_rows`` output sorted by ``draw``, collecting only the model."""
    prepare_session(sample.sparkSession)
    sorted_sample = sample.repartition(1).sortWithinPartitions("draw").drop("draw")
    empty_table = arrow_schema(sorted_sample.schema.toDDL()).empty_table()

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            yield pa.record_batch(
                {"model": [pickle.dumps(fit(pa.Table.from_batches(all_batches)))]}
            )
            pa.default_memory_pool().release_unused()

    models = sorted_sample.mapInArrow(fit_partition, "model binary").collect()
    return pickle.loads(models[0].model) if models else fit(empty_table)
