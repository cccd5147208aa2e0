"""Weekly bars and RSI signals. Weekly RSI changes slowly enough to identify cycle turning points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, trunc

from ledgerloom.operators.cleaning import non_finite_to_null
from ledgerloom.operators.rolling import with_steps
from ledgerloom.plans.market.bars import BAR_VALUES
from ledgerloom.plans.market.indicators import (
    OVERBOUGHT,
    OVERSOLD,
    forward_return,
    rsi,
    rsi_zone,
)


def resample_weekly(bars_df: DataFrame, *last_value_cols: str) -> DataFrame:
    """Resample daily bars to one OHLCV bar per ticker and week with at least one trading day.

    ``bar_date`` holds the week's Monday, so every indicator works on the result. Non-finite values are treated as
    missing and skipped. ``last_value_cols`` take their values from the week's last bar. Input already partitioned
    by ticker is not shuffled again.
    """
    daily_df = non_finite_to_null(bars_df).withColumns(
        {"day": col("bar_date"), "bar_date": trunc("bar_date", "week")}
    )
    return daily_df.groupBy("ticker", "bar_date").agg(
        count("*").alias("n_bars"),
        expr("min_by(open, day) FILTER (WHERE open IS NOT NULL) AS open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "day").alias("close"),
        F.sum("volume").alias("volume"),
        *(max_by(name, "day").alias(name) for name in last_value_cols),
    )


def compute_weekly_signals(
    bars_df: DataFrame,
    period: int = 14,
    overbought: float = OVERBOUGHT,
    oversold: float = OVERSOLD,
    horizon: int = 30,
) -> DataFrame:
    """Return weekly bars with RSI, the RSI ``zone``, and the forward return over ``horizon`` daily bars."""
    weekly_df = with_steps(
        resample_weekly(with_steps(bars_df, forward_return(horizon)), "forward_return"),
        rsi(period),
    )
    zone = rsi_zone(overbought, oversold).alias("zone")
    week_start = col("bar_date").alias("week_start")
    return weekly_df.select(
        "ticker", week_start, "n_bars", *BAR_VALUES, "rsi", zone, "forward_return"
    )
