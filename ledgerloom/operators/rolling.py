"""Rolling statistics over multiple time series.

``window`` is partitioned by the series key and ordered by date. Frames count rows, not days, and a statistic
is null until its frame is full of non-null values. All operators on the same window share one shuffle
and one sort.
"""

from functools import reduce
from itertools import zip_longest
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    row_number,
    stddev_samp,
    when,
)

LONGEST_DIRECT_FRAME = 24

# Successive withColumns mappings; each step may reference columns from earlier steps.
Steps = list[dict[str, Column]]


def merge_steps(*computations: Steps) -> Steps:
    """Merge the first steps of all computations, then their second steps, and so on."""
    return [reduce(or_, steps) for steps in zip_longest(*computations, fillvalue={})]


def with_steps(df: DataFrame, *computations: Steps) -> DataFrame:
    """Add the columns of several computations, then drop their underscore-prefixed temporary columns.

    Each step that uses a window costs another pass over the sorted rows. Merged computations take only as
    many passes as the longest one, and shared temporary columns are computed once.
    """
    steps = merge_steps(*computations)
    temp_columns = [name for step in steps for name in step if name.startswith("_")]
    for step in steps:
        df = df.withColumns(step)
    return df.drop(*temp_columns)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row of a series to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, 0)


def aggregate_full_window(
    aggregate: Column, column: Column | str, window: WindowSpec, size: int
) -> Column:
    """Evaluate ``aggregate`` over the last ``size`` rows; null unless ``column`` has ``size`` non-null values there."""
    frame = window.rowsBetween(1 - size, 0)
    return when(count(column).over(frame) == size, aggregate.over(frame))


def rolling_std(column: str, window: WindowSpec, size: int) -> Column:
    """Return the sample standard deviation of the last ``size`` values; exactly 0 if they are all equal."""
    return aggregate_full_window(stddev_samp(column), column, window, size)


def rolling_mean(
    column: str, window: WindowSpec, size: int, output_column: str
) -> Steps:
    """Build the steps that compute the mean of the last ``size`` values.

    Spark re-aggregates a sliding frame for every row, so a long frame is built from a few lagged sums of a
    shorter one: 200 rows take 17 additions. Unlike a difference of running totals, this loses no precision.
    The mean of equal values is exactly that value, so a constant price never exceeds its own average.
    """
    position = f"_{column}_position"
    previous = f"_{column}_before"
    last_change = f"_{column}_moved_at"
    last_change_steps = [
        {position: row_number().over(window), previous: lag(column).over(window)},
        {
            last_change: expr(
                f"max(if(`{column}` <=> `{previous}`, NULL, `{position}`))"
            ).over(expanding_window(window))
        },
    ]
    mean = f"if(`{position}` - `{last_change}` >= {size - 1}, `{column}`, `_{column}_sum_{size}` / {size})"
    return [
        *merge_steps(last_change_steps, _rolling_sum(column, window, size)),
        {output_column: expr(mean)},
    ]


def _rolling_sum(column: str, window: WindowSpec, size: int) -> Steps:
    output_column = f"_{column}_sum_{size}"
    block_size = next(
        (divisor for divisor in range(size // 4, 1, -1) if size % divisor == 0), None
    )
    if size <= LONGEST_DIRECT_FRAME or block_size is None:
        return [
            {output_column: aggregate_full_window(F.sum(column), column, window, size)}
        ]
    block_sum = col(f"_{column}_sum_{block_size}")
    lagged_sums = (
        lag(block_sum, offset).over(window)
        for offset in range(block_size, size, block_size)
    )
    return [
        *_rolling_sum(column, window, block_size),
        {output_column: reduce(add, lagged_sums, block_sum)},
    ]


def collapse_runs(df: DataFrame, key: str, date: str, label: str) -> DataFrame:
    """Run-length encode each series by ``label``, returning ``start_date``, ``end_date`` and ``n_rows`` per run.

    Each run ends on the next run's start date, and the last on the series' last date, so there are no gaps.
    """
    window = Window.partitionBy(key).orderBy(date)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_df = df.select(
        key,
        date,
        label,
        lag(label).over(window).alias("_before"),
        row_number().over(window).alias("_position"),
        count("*").over(unbounded_window).alias("_length"),
        F.max(date).over(unbounded_window).alias("_last_date"),
    )
    run_starts = lagged_df.filter(f"_position = 1 OR NOT `{label}` <=> _before")
    next_position = coalesce(lead("_position").over(window), col("_length") + 1)
    return run_starts.select(
        key,
        col(date).alias("start_date"),
        coalesce(lead(date).over(window), "_last_date").alias("end_date"),
        label,
        (next_position - col("_position")).alias("n_rows"),
    )
