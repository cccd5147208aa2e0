"""Array and span expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it for every array element."""
    return transform(array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the array of integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce the sliding window of ``width`` elements starting at each position, in ``O(log width)`` passes.

    The partial results passed to ``combine`` may cover overlapping ranges, and are null past the end of the array.
    """
    if width == 1:
        return values
    half = (width + 1) // 2

    def combine_halves(partials: Column) -> Column:
        return zip_with(
            partials,
            F.slice(partials, width - half + 1, size(partials)),
            lambda a, b: combine(a, b),
        )

    return let(sliding_reduce(values, half, combine), combine_halves)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays, or 0 if either is null."""
    matches = array_append(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
    return coalesce(array_position(matches, False) - 1, lit(0)).cast("int")


def document_key() -> Column:
    """Build a document key that sorts by id, nulls first. Rows with the same id and text share a key."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that avoids collisions by being longer than ``base_name`` and every name in ``df``."""
    return "_" * max(map(len, df.columns)) + base_name


def merge_spans(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` ranges into a sorted ``spans`` array per ``doc``.

    ``extra_aggs`` are additional per-document aggregates.
    """
    doc_window = Window.partitionBy("doc").orderBy("start", "stop")
    max_stop = F.max("stop").over(doc_window.rowsBetween(Window.unboundedPreceding, 0))
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = spans.withColumns(
        {
            "opens": when(col("start") <= prev_max_stop, None).otherwise(col("start")),
            "closes": when(lead("start").over(doc_window) <= max_stop, None).otherwise(
                max_stop
            ),
        }
    )
    starts, stops = (sort_array(collect_list(name)) for name in ("opens", "closes"))
    return boundaries.groupBy("doc").agg(
        arrays_zip(starts, stops).cast(SPANS_TYPE).alias("spans"), *extra_aggs
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of ``spans``."""
    return aggregate(
        spans, lit(0).cast("bigint"), lambda total, span: total + span.stop - span.start
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``results`` on its document key ``doc``, as the struct column ``output_col`` (null if unmatched)."""
    join_key = unique_column_name(docs, output_col)
    keyed_results = results.select(
        col("doc").alias(join_key),
        struct(*results.drop("doc").columns).alias(output_col),
    )
    return (
        docs.drop(output_col)
        .withColumn(join_key, document_key())
        .join(keyed_results, join_key, "left")
        .drop(join_key)
    )
