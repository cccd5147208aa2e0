"""Split a raw table into batches to backfill a stored table or replay history as a stream."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def split_by_arrival(
    df: DataFrame, arrival_col: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches in ``arrival_col`` order. Null arrivals go in the first batch."""
    fractions = [index / n_batches for index in range(1, n_batches)]
    if not fractions:
        return [df]
    # Collect the split points as strings to avoid time zone conversion.
    split_points = df.select(
        percentile_approx(arrival_col, fractions, 100).cast("array<string>")
    ).first()[0]
    if split_points is None:
        return [df]
    bounds: list[Column] = [
        lit(point).cast(df.schema[arrival_col].dataType) for point in split_points
    ]
    arrival = col(arrival_col)
    return [
        df.filter(arrival.isNull() | (arrival <= bounds[0])),
        *(
            df.filter((arrival > start) & (arrival <= end))
            for start, end in pairwise(bounds)
        ),
        df.filter(arrival > bounds[-1]),
    ]
