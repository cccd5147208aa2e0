"""Null-aware numeric expressions that never raise and are independent of row order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    exp,
    get,
    lit,
    log,
    rint,
    try_divide,
    when,
)

MIN_PROBABILITY = 1e-12


def clip(expr: str, low: float, high: float) -> Column:
    """Clamp a column or SQL expression, preserving nulls."""
    return F.expr(f"if({expr} <= {low}, {low}, if({expr} > {high}, {high}, {expr}))")


def clip_or_low(expr: str, low: float, high: float) -> Column:
    """Clamp a column or SQL expression, replacing nulls with ``low``."""
    return F.expr(f"least({high}, greatest({low}, {expr}))")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def log_odds(probability: str) -> Column:
    """Return the inverse of ``sigmoid``. Inputs are clipped ``MIN_PROBABILITY`` away from 0 and 1 to keep it finite."""
    clipped = clip(probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    return log(clipped / (1 - clipped))


def rounded_percent(count: Column, total: Column, decimals: int) -> Column:
    """Return ``100 * count / total`` for integer inputs, rounded half to even.

    Scaling is applied before the division so that intermediate floating-point error cannot change how an
    exact tie is rounded.
    """
    scale = 10.0**decimals
    return rint(count * (100 * scale) / total) / scale + 0.0


def as_doubles(columns: Sequence[str]) -> Column:
    """Combine the given columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def row_sum(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of non-null values, or 0 if all are null."""
    return F.expr(" + ".join(f"coalesce(double(`{name}`), 0D)" for name in columns))


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of non-null values, or null if all are null."""
    return try_divide(
        row_sum(columns),
        F.expr(" + ".join(f"double(`{name}` IS NOT NULL)" for name in columns)),
    )


def in_bin(column: str, low: float, high: float) -> Column:
    """Return 1 if the value is in ``(low, high]``, otherwise 0 (including for null)."""
    return F.expr(f"if(`{column}` > {low} AND `{column}` <= {high}, 1, 0)")


def label_by_threshold(
    value: Column,
    threshold: Column,
    high_label: str,
    low_label: str,
    default_label: str,
) -> Column:
    """Label values above ``threshold`` or below ``-threshold``. All others, including null, get ``default_label``."""
    return (
        when(value > threshold, high_label)
        .when(value < -threshold, low_label)
        .otherwise(default_label)
    )


def argmax_label(columns_by_label: dict[str, str]) -> Column:
    """Return the label of the column with the largest value (first on ties), or null if the first column is null."""
    values = array(*columns_by_label.values())
    position = array_position(values, array_max(values)).cast("int")
    return when(values[0].isNotNull(), get(lit(list(columns_by_label)), position - 1))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def decimal_sum(column: str, multiplier: str = "1") -> Column:
    """Sum a group's integers exactly, as a decimal to avoid 64-bit overflow. Return 0 if there are no values."""
    return F.expr(
        f"coalesce(sum(cast(`{column}` AS decimal(38, 0)) * {multiplier}), 0)"
    )


def money_sum(column: str) -> Column:
    """Sum a group's amounts and round to cents, returning 0 if there are no values.

    Whole cents and millionths of a cent are summed separately. Both are integer-valued, so the result is
    independent of partitioning while keeping the speed of double arithmetic.
    """
    cents = f"`{column}` * 100"
    exact_cents = (
        f"sum(rint({cents})) + sum(rint(({cents} - rint({cents})) * 1e6)) / 1e6"
    )
    return F.expr(f"coalesce(round({exact_cents}) / 100, 0D)")
