"""Market queries over the landed tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.rolling import collapse_runs, with_steps
from ledgerloom.operators.summaries import compute_box_plot_statistics
from ledgerloom.plans.market import (
    comparisons,
    indicators,
    jobs,
    portfolio,
    studies,
    weekly,
)
from ledgerloom.plans.market.bars import BAR_KEY, BAR_VALUES, read_series
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.workspace import new_scratch_path


def _read_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assets")


def _read_returns_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.aligned_returns(
        read_series(spark, data_dir), _read_assets(spark, data_dir), by_ticker=True
    )


def bars_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the bars of every listed asset over the study period."""
    return jobs.ingest_bars(spark, data_dir, new_scratch_path(spark, "market")).rows


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed bars in three batches and return the resulting price history."""
    return jobs.upsert_bars(
        spark, data_dir, new_scratch_path(spark, "market"), n_batches=3
    ).rows


def phase_return_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day counts and return statistics per asset and cycle phase over the study period."""
    return jobs.study_phases(spark, data_dir, new_scratch_path(spark, "market")).rows


def market_comparison_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare assets by growth, risk, benchmark relationship and latest cycle phase over the study period."""
    return jobs.compare_markets(spark, data_dir, new_scratch_path(spark, "market")).rows


def indicator_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar with all eighteen indicators."""
    return indicators.with_all_indicators(read_series(spark, data_dir, *BAR_VALUES))


def moving_averages_and_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages and Bollinger Bands of the close."""
    bars_df = with_steps(
        read_series(spark, data_dir),
        indicators.sma(50),
        indicators.sma(200),
        indicators.bands(),
    )
    return bars_df.select(
        *BAR_KEY, "close", "sma_50", "sma_200", *indicators.BAND_COLUMNS
    )


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average and MACD of the close."""
    return with_steps(
        read_series(spark, data_dir), indicators.ema(), indicators.macd()
    ).drop("close")


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return with_steps(read_series(spark, data_dir), indicators.rsi()).drop("close")


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume and the ratio of volume to its 20-bar mean."""
    bars_df = read_series(spark, data_dir, "close", "volume")
    enriched_df = with_steps(
        bars_df, indicators.on_balance_volume(), indicators.volume_ratio()
    )
    return enriched_df.select(*BAR_KEY, *indicators.VOLUME_COLUMNS)


def returns_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's daily return and drawdown from the running maximum close."""
    return with_steps(
        read_series(spark, data_dir), indicators.daily_return(), indicators.drawdown()
    )


def cycle_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with its market cycle phase."""
    return with_steps(read_series(spark, data_dir), indicators.cycle_phase()).select(
        *BAR_KEY, "cycle_phase"
    )


def phase_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive bars in the same cycle phase into one row per run."""
    runs_df = collapse_runs(
        cycle_phases(spark, data_dir), "ticker", "bar_date", "cycle_phase"
    )
    return runs_df.withColumnRenamed("n_rows", "n_bars")


def phase_return_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily returns by ticker and cycle phase."""
    bars_df = with_steps(
        read_series(spark, data_dir),
        indicators.cycle_phase(),
        indicators.daily_return(),
    )
    return compute_box_plot_statistics(
        bars_df, ["ticker", "cycle_phase"], "daily_return"
    )


def phase_risk_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the Sharpe ratio of next-day returns for each cycle phase with buy-and-hold."""
    return studies.risk_adjusted_by_phase(read_series(spark, data_dir))


def phase_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily weights, returns and value of each benchmark's phase-based portfolio, alongside buy-and-hold."""
    return portfolio.backtest_phase_portfolios(
        read_series(spark, data_dir), _read_assets(spark, data_dir)
    )


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each ticker's daily returns into a year-by-month pivot table."""
    return studies.pivot_monthly_returns(read_series(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close and indicators, and its maximum drawdown."""
    latest_df = indicators.latest_indicators(read_series(spark, data_dir))
    return latest_df.select(
        *BAR_KEY, "close", "cycle_phase", "rsi", "bb_pct", "drawdown", "max_drawdown"
    )


def post_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's return over the twelve months after each of its events."""
    return studies.returns_after_events(
        read_series(spark, data_dir), read_table(spark, data_dir, "asset_events")
    )


def rsi_extreme_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise 30-bar forward returns after overbought and oversold RSI readings."""
    return studies.returns_after_rsi_extremes(read_series(spark, data_dir))


def weekly_bar_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's weekly bars with overbought and oversold RSI signals and forward returns."""
    return weekly.compute_weekly_signals(read_series(spark, data_dir, *BAR_VALUES))


def price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the closes of each market's assets on the union of their trading calendars."""
    return comparisons.price_panel(
        read_series(spark, data_dir), _read_assets(spark, data_dir)
    )


def aligned_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns of each market's assets on shared dates, forward-filling prices on non-trading days."""
    return comparisons.aligned_returns(
        read_series(spark, data_dir), _read_assets(spark, data_dir)
    )


def common_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns on the days when all of a market's assets traded, without forward-filling."""
    return comparisons.common_day_returns(
        read_series(spark, data_dir), _read_assets(spark, data_dir)
    )


def rebased_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase the prices of each market's assets to 100 on their first common day."""
    return comparisons.rebased_prices(
        read_series(spark, data_dir), _read_assets(spark, data_dir)
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's annualised 30-day rolling volatility and its mean."""
    return comparisons.rolling_volatility(_read_returns_by_ticker(spark, data_dir))


def return_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, dispersion, quartiles and excess kurtosis of each asset's daily returns."""
    return comparisons.return_statistics(_read_returns_by_ticker(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each asset's daily returns, using 150 bins shared across its market."""
    return comparisons.return_histogram(aligned_returns(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns within each market."""
    return comparisons.return_correlations(
        read_series(spark, data_dir), _read_assets(spark, data_dir)
    )


def benchmark_correlation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's correlation with its benchmark by year."""
    return comparisons.benchmark_correlation_by_year(
        aligned_returns(spark, data_dir), _read_assets(spark, data_dir)
    )


def beta_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's beta to its benchmark in each of the benchmark's cycle phases."""
    return comparisons.beta_by_phase(
        read_series(spark, data_dir), _read_assets(spark, data_dir)
    )
