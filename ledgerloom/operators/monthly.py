"""Monthly time series that treat missing months as 0."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, last_day, month, trunc, year

from ledgerloom.functions.numeric import sum_or_zero
from ledgerloom.sources.workspace import checkpoint


def resample_monthly(rows: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Sum ``value_col`` by ``month_end``, zero-filling missing months between the first and last date."""
    dated = rows.dropna(subset=[date_col]).select(
        trunc(date_col, "month").alias("month"), value_col
    )
    month_range = dated.selectExpr(
        "sequence(min(month), max(month), INTERVAL 1 MONTH) AS months"
    )
    padded = dated.unionByName(
        month_range.selectExpr("explode(months) AS month"), allowMissingColumns=True
    )
    return padded.groupBy(last_day("month").alias("month_end")).agg(
        sum_or_zero(value_col).alias(value_col)
    )


def monthly_trend(
    rows: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Fit a least-squares linear trend to each key's monthly totals and forecast the next month.

    All keys share the same month range, from the first to the last date, indexed from 0. Missing months contribute
    nothing to the regression sums, so they are never materialised.
    """
    grouped = rows.groupBy(key, (year(date_col) * 12 + month(date_col)).alias("month"))
    monthly = checkpoint(grouped.agg(sum_or_zero(value_col).alias("y"))).dropna()
    first_month, last_month = monthly.selectExpr(
        "coalesce(min(month), 0)", "coalesce(max(month), 0)"
    ).first()
    n = last_month - first_month + 1
    midpoint = (n - 1) / 2
    fitted = monthly.groupBy(key).agg(
        expr(f"sum(y) / {n} AS mean"),
        expr(
            f"try_divide(sum((month - {first_month} - {midpoint}D) * y), {n * (n * n - 1) / 12}D) AS slope"
        ),
    )
    return fitted.selectExpr(
        f"`{key}`",
        f"{n} AS n_months",
        "slope",
        f"mean - slope * {midpoint}D AS intercept",
        f"intercept + slope * {n} AS next_month_forecast",
    )
