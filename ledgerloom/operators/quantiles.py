"""Exact quantiles and histograms for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from ledgerloom.operators.joins import join_lookup
from ledgerloom.operators.ordered import RangePartitionedOrder


def cumulative_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count each group's non-null values as ``n``, with ascending running total ``n_so_far`` and total ``n_overall``."""
    counts = (
        df.dropna(subset=[column]).groupBy(*keys, column).agg(count("*").alias("n"))
    )
    return RangePartitionedOrder(counts, keys, [column]).running_totals("n")


def value_at(column: str, position: str) -> str:
    """Build a SQL aggregate over cumulative counts that returns the value at a zero-based sorted ``position``."""
    return f"min(CASE WHEN n_so_far > {position} THEN `{column}` END)"


def interpolate_quantiles(
    column: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Build aggregates over cumulative counts that linearly interpolate quantiles at position ``p * (n - 1)``."""
    quantiles = []
    for name, probability in probabilities.items():
        position = f"({probability}D * (n_overall - 1))"
        lower = value_at(column, f"floor({position})")
        upper = value_at(column, f"ceil({position})")
        quantiles.append(
            expr(f"{lower} + ({upper} - {lower}) * max({position} % 1) AS `{name}`")
        )
    return quantiles


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group that has a non-null value, with one quantile column per named probability."""
    return (
        cumulative_counts(df, keys, column)
        .groupBy(*keys)
        .agg(*interpolate_quantiles(column, probabilities))
    )


def with_quantile_buckets(
    df: DataFrame, measures: Mapping[str, Column], tiles: int
) -> DataFrame:
    """Add a bucket column per named non-null measure: ``1 + floor(tiles * rows with a lower value / all rows)``.

    Unlike ``ntile``, ties share a bucket. Only the ``tiles - 1`` boundary values of each measure
    are collected to the driver; rows are then bucketed without a shuffle.
    """
    values = df.select(
        *(value.cast("double").alias(name) for name, value in measures.items())
    )
    counts = cumulative_counts(
        values.unpivot([], list(measures), "measure", "value"), ["measure"], "value"
    )
    boundary_exprs = [
        value_at("value", f"({tile} * n_overall - 1) div {tiles}")
        for tile in range(1, tiles)
    ]
    boundaries = dict(
        counts.groupBy("measure")
        .agg(expr(f"array({', '.join(boundary_exprs)})"))
        .collect()
    )
    return df.withColumns(
        {
            name: sum(
                (
                    (value > boundary).cast("int")
                    for boundary in boundaries.get(name, [])
                ),
                lit(1),
            )
            for name, value in measures.items()
        }
    )


def histogram(
    df: DataFrame,
    column: str,
    n_bins: Column,
    range_keys: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Count each ``keys`` group in equal-width bins spanning all values with the same ``range_keys``.

    Returns a zero-based ``bin``, ``bin_low`` and ``n`` for non-empty bins. Bins are left-closed and right-open,
    except that the last also includes the maximum. ``df`` is scanned twice.
    """
    non_null_df = df.dropna(subset=[column])
    ranges = non_null_df.groupBy(*range_keys).agg(
        F.min(column).alias("_low"), F.max(column).alias("_high")
    )
    joined_df = join_lookup(non_null_df, ranges, range_keys).withColumn("_bins", n_bins)
    position = f"coalesce(try_divide(_bins * (`{column}` - _low), _high - _low), 0)"
    binned_df = joined_df.withColumn(
        "bin", expr(f"int(least(floor({position}), _bins - 1))")
    )
    return binned_df.groupBy(*range_keys, *keys, "bin").agg(
        expr("min(_low + bin * (_high - _low) / _bins) AS bin_low"),
        count("*").alias("n"),
    )
