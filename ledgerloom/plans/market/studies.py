"""Per-ticker return analysis by cycle phase, by month, after events and after RSI extremes."""

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    expr,
    row_number,
    stddev_samp,
    try_divide,
    year,
)

from ledgerloom.operators.joins import fan_out, join_as_of
from ledgerloom.operators.rolling import with_steps
from ledgerloom.plans.market.indicators import (
    OVERBOUGHT,
    OVERSOLD,
    cycle_phase,
    daily_return,
    forward_return,
    rsi,
    rsi_zone,
    ticker_window,
)


def returns_by_phase(bars_df: DataFrame) -> DataFrame:
    """Compute day counts and the mean and standard deviation of daily returns per asset and cycle phase."""
    phase_stats_df = (
        with_steps(bars_df, cycle_phase(), daily_return())
        .groupBy("ticker", "asset", "cycle_phase")
        .agg(
            count("*").alias("n_days"),
            count("daily_return").alias("n_returns"),
            avg("daily_return").alias("mean_return"),
            stddev_samp("daily_return").alias("std_return"),
        )
    )
    pct_days = col("n_days") * 100 / F.sum("n_days").over(Window.partitionBy("ticker"))
    return phase_stats_df.select(
        "ticker",
        "asset",
        "cycle_phase",
        "n_days",
        pct_days.alias("pct_days"),
        "n_returns",
        "mean_return",
        "std_return",
    )


def risk_adjusted_by_phase(
    bars_df: DataFrame, periods_per_year: int = 252
) -> DataFrame:
    """Compute the annualised Sharpe ratio of next-day returns per phase, alongside the buy-and-hold ratio.

    The phase is only known at the close, so it is paired with the next bar's return. Using the same bar's return
    would introduce look-ahead bias, because that price move determined the label.
    """
    returns_df = with_steps(bars_df, cycle_phase(), forward_return(1)).filter(
        "forward_return IS NOT NULL"
    )
    mean = avg("forward_return")
    stddev = stddev_samp("forward_return")
    full_window = Window.partitionBy("ticker")
    return (
        returns_df.withColumn(
            "holding", try_divide(mean.over(full_window), stddev.over(full_window))
        )
        .groupBy("ticker", "cycle_phase")
        .agg(
            count("*").alias("n"),
            mean.alias("mean_next_return"),
            (try_divide(mean, stddev) * sqrt(periods_per_year)).alias("sharpe"),
            (F.max("holding") * sqrt(periods_per_year)).alias("holding_sharpe"),
        )
    )


def pivot_monthly_returns(bars_df: DataFrame) -> DataFrame:
    """Pivot summed (not compounded) daily returns into a year-by-month table. Months without bars are null."""
    month_exprs = [
        expr(
            f"sum(coalesce(daily_return, 0)) FILTER (WHERE month = {month}) AS m{month:02d}"
        )
        for month in range(1, 13)
    ]
    returns_df = with_steps(bars_df, daily_return()).withColumns(
        {"year": year("bar_date"), "month": F.month("bar_date")}
    )
    return returns_df.groupBy("ticker", "year").agg(*month_exprs)


def returns_after_events(
    bars_df: DataFrame, events_df: DataFrame, months: int = 12, min_bars: int = 11
) -> DataFrame:
    """Compute the return from the first to the last bar in the ``months`` after each event, bounds inclusive.

    Only the first and last bars are looked up; their row numbers give the bar count. Events with the same ticker
    and date share one lookup.
    """
    numbered_df = bars_df.select(
        "ticker", "bar_date", "close", row_number().over(ticker_window())
    )
    first_bars_df = numbered_df.toDF(
        "ticker", "first_date", "first_close", "first_position"
    )
    last_bars_df = numbered_df.toDF(
        "ticker", "last_date", "last_close", "last_position"
    )

    periods_df = events_df.select(
        "ticker", "event_date", add_months("event_date", months).alias("end_date")
    ).distinct()
    periods_df = join_as_of(
        periods_df, first_bars_df, ["ticker"], "event_date", "first_date", forward=True
    )
    periods_df = join_as_of(
        periods_df, last_bars_df, ["ticker"], "end_date", "last_date", forward=False
    )
    returns_df = periods_df.selectExpr(
        "ticker",
        "event_date",
        "first_date",
        "last_date",
        "last_position - first_position + 1L AS n_bars",
        "(last_close / first_close - 1) * 100 AS return_pct",
    ).filter(col("n_bars") >= min_bars)
    return fan_out(events_df, returns_df, ["ticker", "event_date"], "event_id").select(
        "event_id", *returns_df.columns
    )


def returns_after_rsi_extremes(
    bars_df: DataFrame,
    overbought: float = OVERBOUGHT,
    oversold: float = OVERSOLD,
    horizon: int = 30,
) -> DataFrame:
    """Summarise forward returns over the ``horizon`` bars after an overbought or oversold RSI reading."""
    signals_df = with_steps(bars_df, rsi(), forward_return(horizon)).withColumn(
        "zone", rsi_zone(overbought, oversold)
    )
    extremes_df = signals_df.dropna(subset=["zone", "forward_return"])
    return extremes_df.groupBy("ticker", "zone").agg(
        expr("count(1) AS n"),
        expr("median(forward_return) AS median_return"),
        expr("count_if(forward_return < 0) / count(1) AS share_negative"),
        expr("count_if(forward_return > 0) / count(1) AS share_positive"),
    )
