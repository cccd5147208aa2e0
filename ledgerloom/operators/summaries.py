"""Per-group summary statistics of a column's distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, percentile

from ledgerloom.functions.statistics import QUARTILES


def compute_box_plot_statistics(
    df: DataFrame, keys: Sequence[str], column: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute each group's exact quartiles, whiskers and outlier count.

    Whiskers extend to the most extreme values within ``iqr_multiplier`` interquartile ranges of the box. Values are
    pre-aggregated into counts before the shuffle, so a group may have any number of rows, but its distinct values,
    such as one ticker's daily returns, must fit in one task.
    """
    counts = (
        df.dropna(subset=[column])
        .groupBy(*keys, col(column).alias("_value"))
        .agg(count("*").alias("_n"))
    )
    quartiles = percentile("_value", list(QUARTILES.values()), col("_n")).over(
        Window.partitionBy(*keys)
    )
    margin = f"{iqr_multiplier}D * (_box[2] - _box[0])"
    is_inlier = expr(f"_value BETWEEN _box[0] - {margin} AND _box[2] + {margin}")
    return (
        counts.withColumn("_box", quartiles)
        .withColumn("_inside", is_inlier)
        .groupBy(*keys)
        .agg(
            expr("sum(_n) AS n"),
            *(
                expr(f"min(_box[{index}]) AS {name}")
                for index, name in enumerate(QUARTILES)
            ),
            expr("min(_value) FILTER (WHERE _inside) AS whisker_low"),
            expr("max(_value) FILTER (WHERE _inside) AS whisker_high"),
            expr("sum(if(_inside, 0, _n)) AS n_outliers"),
        )
    )
