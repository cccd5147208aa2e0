"""Value standardisation, duplicate detection and deduplication."""

from collections.abc import Mapping, Sequence
from math import inf, nan

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

COPIES_PER_BLOCK = 10_000


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Use before comparisons, as Spark sorts NaN above every number."""
    return rows.replace(nan, None, _get_double_columns(rows))


def non_finite_to_null(rows: DataFrame) -> DataFrame:
    return rows.replace([nan, inf, -inf], None, _get_double_columns(rows))


def _get_double_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "double"]


def recode(rows: DataFrame, replacements: Mapping[str, dict]) -> DataFrame:
    """Apply a value mapping to each column, leaving unmapped values unchanged."""
    for column, mapping in replacements.items():
        rows = rows.replace(mapping, subset=[column])
    return rows


def find_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its count in ``n_copies``. Nulls compare equal."""
    return (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )


def surplus_copies(rows: DataFrame, name: str = "row_num") -> DataFrame:
    """Return every occurrence of a duplicated row except the first, numbered from 2.

    Duplicates are counted before the shuffle, then expanded in blocks repartitioned across all cores, so a
    heavily duplicated row skews neither the aggregation nor the output.
    """
    block_starts = expr(f"explode(sequence(2L, n_copies, {COPIES_PER_BLOCK}L))")
    row_numbers = expr(
        f"explode(sequence(_start, least(_start + {COPIES_PER_BLOCK - 1}, n_copies)))"
    )
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = (
        find_duplicate_rows(rows)
        .withColumn("_start", block_starts)
        .repartition(n_cores, "_start", *rows.columns)
    )
    return blocks.select(*rows.columns, row_numbers.alias(name))


def merge_duplicates(rows: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on all columns except ``id_col``, keeping the smallest id."""
    attributes = [name for name in rows.columns if name != id_col]
    return (
        rows.groupBy(*attributes).agg(F.min(id_col).alias(id_col)).select(*rows.columns)
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version: str, **aggregates: Column
) -> DataFrame:
    """Return the record with the highest ``version`` for each key, preserving its null values.

    Rows with the same key and version must be exact duplicates. Columns named in ``aggregates`` are computed over
    all of a key's versions instead.
    """
    value_cols = [
        name for name in rows.columns if name not in (*keys, version, *aggregates)
    ]
    return rows.groupBy(*keys).agg(
        *(expr(f"max_by(`{name}`, `{version}`) AS `{name}`") for name in value_cols),
        F.max(version).alias(version),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def resolve_unique_values(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return ``sole_<value>`` (null on conflict) and the conflict flag ``many_<value>`` per key, ignoring nulls."""
    non_null_rows = rows.dropna(subset=[key, value])
    return non_null_rows.groupBy(key).agg(
        expr(
            f"if(min(`{value}`) = max(`{value}`), min(`{value}`), NULL) AS `sole_{value}`"
        ),
        expr(f"min(`{value}`) != max(`{value}`) AS `many_{value}`"),
    )
