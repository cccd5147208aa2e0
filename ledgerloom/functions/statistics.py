"""Statistical aggregates that return null when undefined, instead of raising or returning floating-point noise."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    count,
    expr,
    percentile,
    regr_intercept,
    regr_slope,
    when,
)

from ledgerloom.functions.numeric import clip

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def has_multiple_values(column: str, paired_column: str | None = None) -> Column:
    """Check for at least two distinct values, ignoring rows where ``paired_column`` (if given) is null.

    Variance is unreliable here: merging partial aggregates introduces rounding error even for a constant column.
    """
    value_expr = (
        f"if(`{paired_column}` IS NULL, NULL, `{column}`)"
        if paired_column
        else f"`{column}`"
    )
    return expr(f"min({value_expr}) < max({value_expr})")


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant."""
    r = f"try_divide(regr_sxy(`{y}`, `{x}`), sqrt(regr_sxx(`{y}`, `{x}`) * regr_syy(`{y}`, `{x}`)))"
    return when(has_multiple_values(x, y) & has_multiple_values(y, x), clip(r, -1, 1))


def least_squares(
    x: str, y: str, slope: str = "slope", intercept: str = "intercept"
) -> list[Column]:
    """Return the OLS slope and intercept of ``y`` on ``x`` over non-null pairs, or nulls if ``x`` is constant."""
    x_varies = has_multiple_values(x, y)
    return [
        when(x_varies, regr_slope(y, x)).alias(slope),
        when(x_varies, regr_intercept(y, x)).alias(intercept),
    ]


def excess_kurtosis(column: str) -> Column:
    """Return the bias-corrected excess kurtosis: null for fewer than four values, and 0 for a constant column."""
    n = f"double(count(`{column}`))"
    corrected = f"(({n} + 1) * kurtosis(`{column}`) + 6) * try_divide({n} - 1, ({n} - 2) * ({n} - 3))"
    return when(
        count(column) >= 4,
        when(has_multiple_values(column), expr(corrected)).otherwise(0.0),
    )


def quartiles(column: str) -> list[Column]:
    """Return the exact ``q1``, ``median`` and ``q3``.

    Each group's distinct values are held in memory, so use this for groups bounded by a date range, such as one
    ticker's returns. Use ``operators.quantiles`` for arbitrarily large groups.
    """
    percentiles = percentile(column, list(QUARTILES.values()))
    return [percentiles[index].alias(name) for index, name in enumerate(QUARTILES)]


def correlation_p_value(r: str, n: str) -> Column:
    """Return the two-sided p-value of a correlation under Student's t with ``n - 2`` degrees of freedom.

    Evaluates the regularised incomplete beta function at ``1 - r^2`` using Apache Commons Math, which
    ships with Spark.
    """
    return expr(f"""
        CASE WHEN `{r}` IS NULL OR `{n}` < 3 THEN NULL
             WHEN abs(`{r}`) >= 1 THEN 0D
             ELSE double(reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta',
                                 1D - `{r}` * `{r}`, (`{n}` - 2) / 2D, 0.5D))
        END""")
