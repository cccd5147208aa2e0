"""Model-agnostic partial dependence: the mean prediction with one feature fixed across all rows (Friedman, 2001)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, posexplode_outer, transform, when

from ledgerloom.operators.attribution import Tree, with_margin_deltas


def partial_dependence(
    rows: DataFrame,
    grid: Sequence[Sequence[float]],
    predict: Callable[[DataFrame, Column], DataFrame],
    trees: Sequence[Tree] = (),
) -> DataFrame:
    """Compute ``mean_probability`` for each feature ``position`` in the ``inputs`` array and ``step`` of its ``grid``.

    ``predict`` adds a ``probability`` given a column of feature arrays. ``effect`` is the mean change from each row's
    baseline prediction, and ``effect_spread`` is the standard deviation of that change over the ``n`` rows. Every row
    is scored at every grid point within its partition, and only partial aggregates are shuffled. Other features are
    held constant, even correlated ones. Empty input gives an empty result.

    If the probability is a sum of ``trees``, pass them to traverse each tree once per row, not once per grid point.
    """
    point_exprs = [
        f"({position}, {step}, double('{value}'))"
        for position, values in enumerate(grid)
        for step, value in enumerate(values)
    ]
    points = expr(f"array({', '.join(point_exprs)})").cast(
        "array<struct<position: int, step: int, forced: double>>"
    )
    baseline = predict(rows.select("inputs"), col("inputs")).withColumnRenamed(
        "probability", "own"
    )
    if trees and point_exprs:
        # A non-outer explode would add a filter that computes the deltas a second time.
        deltas = with_margin_deltas(baseline, "inputs", trees, grid).select(
            "own", posexplode_outer("changes")
        )
        index_cols = [
            points[name][col("pos")].alias(name) for name in ("position", "step")
        ]
        predictions = deltas.select(
            *index_cols, "own", expr("own + col AS probability")
        )
    else:
        position = col("position")
        grid_value = col("forced")
        inputs = transform(
            "inputs",
            lambda value, index: when(index == position, grid_value).otherwise(value),
        )
        predictions = predict(baseline.select("*", inline(points)), inputs)
    return predictions.groupBy("position", "step").agg(
        expr("count(*) AS n"),
        expr("avg(probability) AS mean_probability"),
        expr("avg(probability - own) AS effect"),
        expr("stddev_pop(probability - own) AS effect_spread"),
    )
