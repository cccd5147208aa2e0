"""Correlation matrices and significance tests."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    regr_count,
    try_divide,
    when,
)

from ledgerloom.functions.numeric import as_doubles, clip
from ledgerloom.functions.statistics import correlation_p_value, pearson
from ledgerloom.operators.joins import fan_out
from ledgerloom.operators.ordered import RangePartitionedOrder

SERIES_PER_TILE = 256
VALUES_PER_BAND = 20_000
# Pearson uses deviations from the mean; Spearman uses ranks.
SCORES = ("dev", "rank")


def column_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, n, r)`` for every ordered column pair, using pairwise-complete rows.

    Half of the symmetric matrix is computed in a single scan; only partial aggregates are shuffled.
    """
    # A null row does not affect the aggregates, but ensures every pair has a group even if the input is empty.
    null_row = rows.sparkSession.range(1, numPartitions=1).selectExpr("NULL")
    values = rows.select(as_doubles(columns).alias("values")).union(null_row)
    upper_triangle = (
        values.selectExpr("values", f"explode(sequence(0, {len(columns) - 1})) AS a")
        .selectExpr("values", "a", f"explode(sequence(a, {len(columns) - 1})) AS b")
        .selectExpr("a", "b", "values[a] AS x", "values[b] AS y")
        .groupBy("a", "b")
        .agg(regr_count("x", "y").alias("n"), pearson("x", "y").alias("r"))
    )
    with_names = upper_triangle.withColumn("names", lit(list(columns)))
    full_matrix = with_names.selectExpr(
        "*", "explode(array_distinct(array(a, b))) AS i"
    )
    return full_matrix.selectExpr(
        "names[i] AS column_a", "names[a + b - i] AS column_b", "n", "r"
    )


def series_correlations(
    vectors: DataFrame, group_col: str, key: str, values_col: str, size_col: str
) -> DataFrame:
    """Return each group's correlation matrix as ``(<group_col>, <key>_a, <key>_b, n, r)``.

    ``vectors`` has one row per series, with non-empty ``values_col`` arrays aligned within each group. ``r`` is null
    if either series is constant. The matrix is split into tiles, each computed as one matrix product in one task.
    This avoids a row per pair and day, and limits a task to about two tiles' series regardless of group size.
    """
    n_tiles = f"int(ceil(`{size_col}` / {SERIES_PER_TILE}))"
    tiled = vectors.select(
        group_col,
        key,
        values_col,
        expr(f"pmod(xxhash64(`{key}`), {n_tiles}) AS tile"),
        expr(f"explode(sequence(0, {n_tiles} - 1)) AS other"),
    ).withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})

    def correlate_tile(series: pa.Table) -> pa.Table:
        matrix = (
            series[values_col]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(series.num_rows, -1)
        )
        has_variance = matrix.min(axis=1) < matrix.max(axis=1)
        centred = matrix - matrix.mean(axis=1, keepdims=True)
        normalised = (
            centred
            / np.where(has_variance, np.linalg.norm(centred, axis=1), 1.0)[:, None]
        )
        r = np.clip(normalised @ normalised.T, -1.0, 1.0)
        np.fill_diagonal(r, 1.0)
        a, b = np.nonzero(
            series["other"].to_numpy()[:, None] == series["tile"].to_numpy()
        )
        return pa.table(
            {
                group_col: series[group_col].take(a),
                f"{key}_a": series[key].take(a),
                f"{key}_b": series[key].take(b),
                "n": np.full(len(a), matrix.shape[1]),
                "r": pa.array(r[a, b], mask=~(has_variance[a] & has_variance[b])),
            }
        )

    types = dict(vectors.dtypes)
    schema = f"`{group_col}` {types[group_col]}, `{key}_a` {types[key]}, `{key}_b` {types[key]}, n bigint, r double"
    return tiled.groupBy(group_col, "low", "high").applyInArrow(correlate_tile, schema)


def correlation_tests(
    observations: DataFrame,
    outcomes: DataFrame,
    on: Sequence[str],
    keys: Sequence[str],
    x_cols: Sequence[str],
    y_col: str,
) -> DataFrame:
    """Join observations to outcomes by ``on`` and test each of ``x_cols`` for correlation with ``y_col``.

    For each group of ``keys`` and tested ``signal``, return the number of complete pairs ``n`` and the Pearson
    and Spearman correlations with their two-sided p-values. These are null with fewer than three pairs or if either
    variable is constant. Ties get their average rank.

    Each group must have few outcomes, such as one per day. Outcomes are ranked before the join, weighted by their
    observation counts. The number of observations is unbounded: their values are bucketed into ascending ranges
    (bands), also before the join. Joined pairs are shuffled once for ranking within each band, then reduced to
    per-band sums. ``observations`` is scanned several times.
    """
    values = _count_values_by_band(
        observations, on, [name for name in on if name in keys], x_cols
    )
    weights = observations.groupBy(*on).agg(array(*map(count, x_cols)).alias("weights"))
    targets = outcomes.select(
        *dict.fromkeys([*on, *keys]), expr(f"double(`{y_col}`) AS y")
    ).dropna(subset=["y"])
    pairs = fan_out(
        values,
        _with_weighted_deviations(targets.join(weights, list(on)), keys, len(x_cols)),
        on,
        "band",
    )
    test_keys = [*keys, "position"]
    y_scores = [expr(f"y_{score}s[position] AS y_{score}") for score in SCORES]
    band_stats = _aggregate_band_statistics(
        pairs.select(*test_keys, "band", "x", "n", *y_scores), [*test_keys, "band"]
    )

    # A pair's score is its within-band score plus the score of the band's centre across all bands.
    band_window = Window.partitionBy(*test_keys).orderBy("band")
    centred = band_stats.withColumns(_centred_scores(band_window, col("n")))
    correlations = centred.groupBy(*test_keys).agg(
        F.sum("n").alias("n"),
        _correlation_of("dev").alias("pearson_r"),
        _correlation_of("rank").alias("spearman_r"),
    )
    return correlations.select(
        *keys,
        lit(list(x_cols))[col("position")].alias("signal"),
        "n",
        "pearson_r",
        correlation_p_value("pearson_r", "n").alias("pearson_p"),
        "spearman_r",
        correlation_p_value("spearman_r", "n").alias("spearman_p"),
    )


def _with_weighted_deviations(
    outcomes: DataFrame, keys: Sequence[str], n_weights: int
) -> DataFrame:
    """Add ``y`` and its average rank, both centred on their group's weighted mean, for each entry of ``weights``."""
    window = Window.partitionBy(*keys).orderBy("y")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    deviations, ranks = [], []
    for index in range(n_weights):
        n = expr(f"sum(weights[{index}])")
        weighted_sum = expr(f"sum(weights[{index}] * y)")
        deviations.append(
            col("y") - try_divide(weighted_sum.over(full_window), n.over(full_window))
        )
        ranks.append(n.over(window) - (n.over(tie_window) + n.over(full_window)) / 2)
    return outcomes.withColumns(
        {"y_devs": array(*deviations), "y_ranks": array(*ranks)}
    )


def _count_values_by_band(
    observations: DataFrame,
    on: Sequence[str],
    scope: Sequence[str],
    x_cols: Sequence[str],
) -> DataFrame:
    """Count observations as ``n`` by ``on``, ``position`` in ``x_cols`` and value ``x``, and add each value's ``band``.

    Within each ``scope`` and position, bands are ordered by value. A band holds ``VALUES_PER_BAND`` aggregated rows,
    plus those of its last value, which has one row per ``on`` key regardless of its frequency.
    """
    values = observations.select(
        *on, posexplode(as_doubles(x_cols)).alias("position", "x")
    ).filter("x IS NOT NULL")
    counts = values.groupBy(*on, "position", "x").agg(count("*").alias("n"))
    keys = [*scope, "position", "x"]
    distinct_values = counts.groupBy(*keys).agg(count("*").alias("uses"))
    cumulative = RangePartitionedOrder(
        distinct_values, [*scope, "position"], ["x"]
    ).running_totals("uses")
    return counts.join(
        cumulative.select(
            *keys, expr(f"(uses_so_far - uses) div {VALUES_PER_BAND} AS band")
        ),
        keys,
    )


def _centred_scores(window: WindowSpec, n_tied: Column) -> dict[str, Column]:
    """Return expressions for ``x`` and its average rank, both mean-centred using ``n`` as a frequency weight."""
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n, weighted_sum = F.sum("n"), expr("sum(n * x)")
    return {
        "x_dev": col("x") - weighted_sum.over(full_window) / n.over(full_window),
        "x_rank": n.over(window) - (n_tied + n.over(full_window)) / 2,
    }


def _aggregate_band_statistics(pairs: DataFrame, band_keys: Sequence[str]) -> DataFrame:
    """Compute each band's mean, min and max ``x``, and its sums of squares and products with ``x`` centred per band."""
    window = Window.partitionBy(*band_keys).orderBy("x")
    n_tied = F.sum("n").over(window.rangeBetween(Window.currentRow, Window.currentRow))
    agg_exprs = [
        "sum(n) AS n",
        "sum(n * x) / sum(n) AS x",
        "min(x) AS lowest",
        "max(x) AS highest",
    ]
    for score in SCORES:
        x, y = f"x_{score}", f"y_{score}"
        agg_exprs += [f"sum(n * {y}) AS {y}", f"sum(n * {x} * {y}) AS {score}_products"]
        agg_exprs += [
            f"sum(n * {column} * {column}) AS {column}_squares" for column in (x, y)
        ]
    return (
        pairs.withColumns(_centred_scores(window, n_tied))
        .groupBy(*band_keys)
        .agg(*map(expr, agg_exprs))
    )


def _correlation_of(score: str) -> Column:
    x, y = f"x_{score}", f"y_{score}"
    is_defined = (
        "sum(n) >= 3 AND min(lowest) < max(highest) AND sum(y_rank_squares) > 0"
    )
    r = f"try_divide(sum({score}_products + {x} * {y}), sqrt(sum({x}_squares + n * {x} * {x}) * sum({y}_squares)))"
    return when(expr(is_defined), clip(r, -1, 1))
