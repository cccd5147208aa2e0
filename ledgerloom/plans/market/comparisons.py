"""Compare a market's assets with each other and with their benchmarks across different trading calendars.

``bars`` holds traded bars and ``assets`` maps each ticker to a market. A market's members are its tickers with
at least one bar, and its calendar is the union of their trading days. Set ``by_ticker`` to get a result that is
already partitioned for downstream per-ticker operations.
"""

from math import sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    stddev_samp,
    year,
)

from ledgerloom.functions.statistics import (
    excess_kurtosis,
    least_squares,
    pearson,
    quartiles,
)
from ledgerloom.operators.correlation import series_correlations
from ledgerloom.operators.panel import align_histories
from ledgerloom.operators.quantiles import histogram
from ledgerloom.operators.rolling import rolling_std, expanding_window, with_steps
from ledgerloom.plans.market.indicators import (
    cycle_phase,
    daily_return,
    latest_indicators,
    ticker_window,
)
from ledgerloom.sources.workspace import checkpoint


class MarketTables(NamedTuple):
    """Input tables for an asset comparison. Each field matches the output of the function with the same name."""

    price_panel: DataFrame
    aligned_returns: DataFrame
    rebased_prices: DataFrame
    rolling_volatility: DataFrame
    return_correlations: DataFrame


def _align_market_histories(
    bars: DataFrame,
    assets: DataFrame,
    value_columns: list[str],
    by_ticker: bool = False,
) -> DataFrame:
    """Align ``close``, ``ret`` or both. Forward-filling a close over a non-trading day leaves the next return unchanged."""
    with_returns = bars.withColumn("ret", _simple_return())
    return align_histories(
        with_returns, assets, "market", "ticker", "bar_date", value_columns, by_ticker
    )


def _explode_closes(histories: DataFrame) -> DataFrame:
    return histories.select("market", "ticker", inline_outer("history")).drop("ret")


def price_panel(
    bars: DataFrame, assets: DataFrame, by_ticker: bool = False
) -> DataFrame:
    """Return each member's close for every day in its market's calendar, or null where it has no bar."""
    return _explode_closes(_align_market_histories(bars, assets, ["close"], by_ticker))


def pivot_prices(
    bars: DataFrame, tickers: list[str], value_column: str = "close"
) -> DataFrame:
    """Pivot a small set of tickers into columns, with one row per day on which any of them has a value."""
    selected = bars.filter(col("ticker").isin(tickers)).dropna(subset=[value_column])
    return selected.groupBy("bar_date").pivot("ticker", tickers).max(value_column)


def _filter_complete_days(panel: DataFrame, value_column: str) -> DataFrame:
    """Keep only the days on which ``value_column`` is non-null for every member of the market."""
    incomplete = (
        panel.filter(isnull(value_column)).select("market", "bar_date").distinct()
    )
    complete = panel.filter(isnotnull(value_column)).join(
        incomplete, ["market", "bar_date"], "left_anti"
    )
    return complete.select(*panel.columns)


def _simple_return() -> Column:
    return col("close") / lag("close").over(ticker_window()) - 1


def _rebase_prices(panel: DataFrame) -> DataFrame:
    rebased = (
        col("close") / first("close").over(expanding_window(ticker_window())) * 100
    )
    return _filter_complete_days(panel, "close").select(
        "market", "ticker", "bar_date", rebased.alias("rebased")
    )


def rebased_prices(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Return closes for the days when all members of a market traded, rebased to 100 on the first such day."""
    return _rebase_prices(price_panel(bars, assets))


def _explode_returns(histories: DataFrame) -> DataFrame:
    exploded = histories.select(
        "market", "ticker", "last_listing", inline_outer("history")
    )
    return exploded.filter("bar_date > last_listing").selectExpr(
        "market", "ticker", "bar_date", "coalesce(ret, 0) AS ret"
    )


def aligned_returns(
    bars: DataFrame, assets: DataFrame, by_ticker: bool = False
) -> DataFrame:
    """Compute simple returns, as fractions, for each day in a market's calendar after its latest listing date."""
    return _explode_returns(_align_market_histories(bars, assets, ["ret"], by_ticker))


def common_day_returns(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Like ``aligned_returns`` without forward fill: all members must have traded on both the day and the previous one."""
    return _filter_complete_days(
        price_panel(bars, assets).withColumn("ret", _simple_return()), "ret"
    ).drop("close")


def _correlate_returns(histories: DataFrame) -> DataFrame:
    shared_days_sql = "sort_array(filter(history, day -> day.bar_date > last_listing))"
    vectors = histories.selectExpr(
        "market",
        "ticker",
        "n_members",
        f"transform({shared_days_sql}, day -> coalesce(day.ret, 0)) AS returns",
    )
    return series_correlations(
        vectors.filter("size(returns) > 0"), "market", "ticker", "returns", "n_members"
    )


def return_correlations(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute the correlation matrix of each market's aligned returns."""
    return _correlate_returns(_align_market_histories(bars, assets, ["ret"]))


def rolling_volatility(
    returns: DataFrame, window_size: int = 30, periods_per_year: int = 252
) -> DataFrame:
    """Compute the annualised rolling volatility of aligned returns in percent, and its mean per ticker."""
    annualised = rolling_std("ret", ticker_window(), window_size) * (
        100 * sqrt(periods_per_year)
    )
    volatility = returns.select(
        "market", "ticker", "bar_date", annualised.alias("volatility")
    )
    return volatility.withColumn(
        "mean_volatility", avg("volatility").over(Window.partitionBy("ticker"))
    )


def return_statistics(returns: DataFrame) -> DataFrame:
    """Compute summary statistics, including excess kurtosis, of each ticker's aligned returns in percent."""
    return (
        returns.withColumn("percent", col("ret") * 100)
        .groupBy("market", "ticker")
        .agg(
            count("*").alias("n"),
            avg("percent").alias("mean"),
            stddev_samp("percent").alias("std"),
            F.min("percent").alias("min"),
            *quartiles("percent"),
            F.max("percent").alias("max"),
            excess_kurtosis("percent").alias("excess_kurtosis"),
        )
    )


def build_market_tables(bars: DataFrame, assets: DataFrame) -> MarketTables:
    """Build all comparison tables from one checkpoint, so the bars are read and aligned only once."""
    histories = checkpoint(
        _align_market_histories(bars, assets, ["close", "ret"], by_ticker=True)
    )
    panel = _explode_closes(histories)
    returns = _explode_returns(histories)
    return MarketTables(
        panel,
        returns,
        _rebase_prices(panel),
        rolling_volatility(returns),
        _correlate_returns(histories),
    )


def compare_assets(
    bars: DataFrame, assets: DataFrame, tables: MarketTables
) -> DataFrame:
    """Return one row per member with its growth, return statistics, benchmark correlation and latest indicators.

    Each table is reduced to one row per ticker before the join. Missing metrics are null, as is the
    correlation with a benchmark from another market.
    """
    benchmarks = assets.selectExpr("ticker AS ticker_a", "benchmark_ticker AS ticker_b")
    benchmark_correlations = tables.return_correlations.join(
        benchmarks, benchmarks.columns, "left_semi"
    )
    comparison = latest_indicators(bars.select("ticker", "bar_date", "close")).join(
        assets, "ticker"
    )
    for metrics in (
        tables.rebased_prices.groupBy("ticker").agg(
            max_by("rebased", "bar_date").alias("final_rebased")
        ),
        return_statistics(tables.aligned_returns).drop("market"),
        tables.rolling_volatility.groupBy("ticker").agg(
            F.max("mean_volatility").alias("mean_volatility")
        ),
        benchmark_correlations.selectExpr("ticker_a AS ticker", "r AS benchmark_r"),
    ):
        comparison = comparison.join(metrics, "ticker", "left")
    return comparison.selectExpr(
        *[
            "market",
            "ticker",
            "asset",
            "n_bars",
            "bar_date AS last_date",
            "final_rebased",
        ],
        *[
            "coalesce(n, 0) AS n_returns",
            "mean AS mean_return",
            "std AS std_return",
            "excess_kurtosis",
        ],
        *["mean_volatility", "benchmark_r", "cycle_phase", "drawdown", "max_drawdown"],
    )


def return_histogram(returns: DataFrame, n_bins: int = 150) -> DataFrame:
    """Compute a histogram of each ticker's aligned returns, using the same bin edges across its market."""
    return histogram(
        checkpoint(returns.drop("bar_date")), "ret", lit(n_bins), ["market"], ["ticker"]
    )


def benchmark_correlation_by_year(returns: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between each asset's aligned returns and its benchmark's, by year."""
    returns = checkpoint(returns.drop("market"))
    joined = _join_benchmark(
        returns, returns.withColumnRenamed("ret", "benchmark_ret"), assets
    )
    return joined.groupBy(
        "ticker", "benchmark_ticker", year("bar_date").alias("year")
    ).agg(count("*").alias("n"), pearson("benchmark_ret", "ret").alias("r"))


def beta_by_phase(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Regress each asset's daily return on its benchmark's to get alpha and beta per benchmark cycle phase."""
    benchmarks = assets.selectExpr("benchmark_ticker AS ticker").distinct()
    benchmark_phases = with_steps(
        bars.join(benchmarks, "ticker"), cycle_phase(), daily_return()
    )
    joined = _join_benchmark(
        with_steps(bars, daily_return())
        .select("ticker", "bar_date", "daily_return")
        .dropna(),
        benchmark_phases.selectExpr(
            "ticker", "bar_date", "cycle_phase", "daily_return AS benchmark_return"
        ).dropna(),
        assets,
    )
    return joined.groupBy("ticker", "benchmark_ticker", "cycle_phase").agg(
        count("*").alias("n"),
        *least_squares("benchmark_return", "daily_return", "beta", "alpha"),
    )


def _join_benchmark(
    asset_returns: DataFrame, benchmark_returns: DataFrame, assets: DataFrame
) -> DataFrame:
    """Join assets to their benchmarks by date. Including the date in the join key limits skew from popular benchmarks."""
    keyed = asset_returns.join(assets.select("ticker", "benchmark_ticker"), "ticker")
    return keyed.join(
        benchmark_returns.withColumnRenamed("ticker", "benchmark_ticker"),
        ["benchmark_ticker", "bar_date"],
    )
