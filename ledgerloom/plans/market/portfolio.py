"""Backtest portfolios of a benchmark and the assets measured against it, allocated by the benchmark's cycle phase."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lag, last, lit, product, when

from ledgerloom.operators.joins import fan_out, join_as_of
from ledgerloom.operators.rolling import expanding_window, with_steps
from ledgerloom.plans.market.bars import BAR_KEY
from ledgerloom.plans.market.indicators import cycle_phase, daily_return, ticker_window
from ledgerloom.sources.workspace import checkpoint

# Target (lead, follower) weights by phase. Any other phase keeps the previous weights.
ALLOCATION = {
    "Accumulation": (0.6, 0.2),
    "Markup": (0.4, 0.5),
    "Distribution": (0.3, 0.1),
    "Markdown": (0.1, 0.0),
}


def _compute_follower_returns(
    bars_df: DataFrame, followers_df: DataFrame, leads_df: DataFrame
) -> DataFrame:
    """Compute the mean follower return between lead bar dates, using each follower's close as of those dates."""
    dates_df = fan_out(
        followers_df,
        leads_df.selectExpr("ticker AS lead", "bar_date"),
        ["lead"],
        "ticker",
    )
    closes_df = bars_df.selectExpr("ticker", "bar_date AS close_date", "close")
    returns_df = with_steps(
        join_as_of(
            dates_df, closes_df, ["ticker"], "bar_date", "close_date", forward=False
        ),
        daily_return(),
    )
    grouped_by_lead = returns_df.groupBy(col("lead").alias("ticker"), "bar_date")
    return grouped_by_lead.agg(avg("daily_return").alias("follower_return"))


def _compound_returns(return_pct_col: str) -> Column:
    return 100 * product(1 + col(return_pct_col) / 100).over(
        expanding_window(ticker_window())
    )


def backtest_phase_portfolios(
    bars_df: DataFrame,
    assets_df: DataFrame,
    allocation: Mapping[str, tuple[float, float]] = ALLOCATION,
) -> DataFrame:
    """Compute weights, percentage returns, and portfolio and buy-and-hold values (base 100) per lead and bar.

    A lead is a benchmark ticker, and its followers are the other assets benchmarked against it. The phase is only
    known at the close, so its weights apply to the next bar's returns. Weights start at 0, unallocated cash earns
    nothing, and there are no transaction costs.
    """
    followers_df = assets_df.filter("benchmark_ticker != ticker").selectExpr(
        "ticker", "benchmark_ticker AS lead"
    )
    lead_bars_df = bars_df.join(
        followers_df.selectExpr("lead AS ticker").distinct(), "ticker"
    )
    leads_df = checkpoint(
        with_steps(lead_bars_df, cycle_phase(), daily_return()).drop(
            "close", "sma_50", "sma_200", "rsi"
        )
    )

    weights = {}
    for i, name in enumerate(("lead_weight", "follower_weight")):
        weight_exprs = (
            when(col("cycle_phase") == phase, targets[i])
            for phase, targets in allocation.items()
        )
        weights[name] = coalesce(
            last(coalesce(*weight_exprs), True).over(expanding_window(ticker_window())),
            lit(0.0),
        )
    prev_lead_weight, prev_follower_weight = (
        lag(name, 1, 0.0).over(ticker_window()) for name in weights
    )
    weighted_return = prev_lead_weight * col(
        "lead_return"
    ) + prev_follower_weight * col("follower_return")
    return (
        leads_df.join(
            _compute_follower_returns(bars_df, followers_df, leads_df), BAR_KEY, "left"
        )
        .withColumns(weights)
        .select(
            *BAR_KEY,
            "cycle_phase",
            *weights,
            col("daily_return").alias("lead_return"),
            "follower_return"
        )
        .fillna(0.0, ["lead_return", "follower_return"])
        .withColumn("portfolio_return", weighted_return + 0.0)
        .withColumns(
            {
                "portfolio_value": _compound_returns("portfolio_return"),
                "hold_value": _compound_returns("lead_return"),
            }
        )
    )
