"""Standardise features using statistics that are fitted once and reused."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    expr,
    inline,
    lit,
    posexplode,
    stddev_pop,
)

from ledgerloom.functions.numeric import as_doubles


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each feature's mean and population standard deviation, or ``None`` if it had no values.

    MLlib's scaler uses the sample standard deviation and cannot skip nulls.
    """

    features: list[str]
    means: list[float | None]
    deviations: list[float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        values = df.select(posexplode(as_doubles(features)).alias("position", "value"))
        stats = values.groupBy("position").agg(
            avg("value"), stddev_pop("value"), F.min("value"), F.max("value")
        )
        means = [None] * len(features)
        stddevs = [None] * len(features)
        for position, mean, stddev, min_value, max_value in stats.collect():
            # A constant feature leaves rounding error in both moments, and dividing by it would inflate scaled values.
            is_constant = min_value is not None and min_value == max_value
            means[position], stddevs[position] = (
                (min_value, 0.0) if is_constant else (mean, stddev)
            )
        return cls(list(features), means, stddevs)

    def scaled(self) -> Column:
        """Return an array of z-scores. Nulls are imputed as 0 (the mean); constant features are only centred."""
        z_scores = [
            (
                "0D"
                if mean is None
                else f"coalesce((`{name}` - double('{mean}')) / double('{stddev or 1}'), 0D)"
            )
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]
        return expr(f"array({', '.join(z_scores)})")


def explode_features(features: Sequence[str], **arrays: Column | str) -> Column:
    """Return a generator column with one row per ``feature``: its ``value`` and its element of each named array."""
    columns = {"feature": lit(list(features)), "value": as_doubles(features), **arrays}
    aliased = [
        (col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]
    return inline(arrays_zip(*aliased)).alias(*columns)
