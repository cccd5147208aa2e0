"""Technical indicators and cycle phases for traded bars, with one row per ``ticker`` and ``bar_date``.

Pass any combination of indicators to ``with_steps``, e.g. ``with_steps(bars_df, rsi(), bands())``. They share a
single shuffle. Each row depends only on bars for the same ticker up to that row's date.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    lag,
    lead,
    row_number,
    try_divide,
    when,
)

from ledgerloom.operators.rolling import (
    Steps,
    aggregate_full_window,
    rolling_mean,
    rolling_std,
    merge_steps,
    expanding_window,
    with_steps,
)
from ledgerloom.operators.smoothing import (
    MACD_COLUMNS,
    convergence_divergence,
    exponential_mean,
)

BAND_COLUMNS = ["bb_upper", "bb_mid", "bb_lower", "bb_width", "bb_pct"]
VOLUME_COLUMNS = ["obv", "vol_sma20", "vol_ratio"]
EMA_SPAN = 21
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
LONGEST_FRAME = 200
OVERBOUGHT, OVERSOLD = 80, 25


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by bar date."""
    return Window.partitionBy("ticker").orderBy("bar_date")


def daily_return() -> Steps:
    """Compute the percentage return since the previous bar, regardless of date gaps."""
    return [
        {"daily_return": (col("close") / lag("close").over(ticker_window()) - 1) * 100}
    ]


def forward_return(n_bars: int) -> Steps:
    """Compute the percentage return over the next ``n_bars``. This looks ahead, so use it only as an outcome."""
    return [
        {
            "forward_return": (
                lead("close", n_bars).over(ticker_window()) / col("close") - 1
            )
            * 100
        }
    ]


def drawdown() -> Steps:
    """Compute the percentage drawdown from the running maximum close."""
    return [
        {
            "drawdown": (
                col("close") / F.max("close").over(expanding_window(ticker_window()))
                - 1
            )
            * 100
        }
    ]


def sma(size: int) -> Steps:
    """Compute ``sma_<size>``, the simple moving average of the last ``size`` closes."""
    return rolling_mean("close", ticker_window(), size, f"sma_{size}")


def ema(span: int = EMA_SPAN) -> Steps:
    """Compute ``ema_<span>``, the exponential moving average of the close."""
    return exponential_mean("close", "ticker", "bar_date", span, f"ema_{span}")


def macd(
    fast: int = MACD_FAST, slow: int = MACD_SLOW, signal: int = MACD_SIGNAL
) -> Steps:
    """Compute the three moving average convergence divergence (MACD) columns from the close."""
    return convergence_divergence("close", "ticker", "bar_date", fast, slow, signal)


def bands(size: int = 20, num_std: float = 2.0) -> Steps:
    """Compute Bollinger Bands, their width relative to the mean, and the close's position within them (%B)."""
    return [
        {
            "bb_mid": aggregate_full_window(
                avg("close"), "close", ticker_window(), size
            ),
            "_reach": num_std * rolling_std("close", ticker_window(), size),
        },
        {
            "bb_upper": expr("bb_mid + _reach"),
            "bb_lower": expr("bb_mid - _reach"),
            "bb_width": expr("2 * _reach / bb_mid"),
            "bb_pct": expr("try_divide(close - (bb_mid - _reach), 2 * _reach)"),
        },
    ]


def rsi(period: int = 14) -> Steps:
    """Compute the unsmoothed relative strength index (RSI) over the last ``period`` price changes.

    RSI is null if the window has no losses. Gains equal losses exactly when the close equals the starting close,
    so the closes are compared directly to avoid floating-point error in the two sums.
    """
    rsi_window = ticker_window().rowsBetween(1 - period, 0)
    rsi_sql = """
        CASE WHEN _start IS NULL OR _losses = 0 THEN NULL
             WHEN close = _start THEN 50
             ELSE 100 * (_gains / (_gains + _losses)) END"""
    return [
        {
            "_previous": lag("close").over(ticker_window()),
            "_start": lag("close", period).over(ticker_window()),
        },
        {
            "_gains": expr("sum(greatest(close - _previous, 0))").over(rsi_window),
            "_losses": expr("sum(greatest(_previous - close, 0))").over(rsi_window),
        },
        {"rsi": expr(rsi_sql)},
    ]


def rsi_zone(overbought: float = OVERBOUGHT, oversold: float = OVERSOLD) -> Column:
    """Label ``rsi`` as ``overbought`` or ``oversold`` when it is beyond that threshold, otherwise null."""
    return when(col("rsi") > overbought, "overbought").when(
        col("rsi") < oversold, "oversold"
    )


def on_balance_volume() -> Steps:
    """Compute ``obv``, a cumulative sum that adds volume on up days and subtracts it on down days."""
    obv_sum = expr(
        "sum(CASE WHEN close > _previous THEN volume WHEN close < _previous THEN -volume ELSE 0 END)"
    )
    return [
        {"_previous": lag("close").over(ticker_window())},
        {
            "obv": when(
                isnotnull("volume"), obv_sum.over(expanding_window(ticker_window()))
            )
        },
    ]


def volume_ratio(size: int = 20) -> Steps:
    """Compute the mean volume over the last ``size`` bars and the ratio of each bar's volume to that mean."""
    mean_volume = aggregate_full_window(avg("volume"), "volume", ticker_window(), size)
    return [
        {f"vol_sma{size}": mean_volume},
        {"vol_ratio": try_divide("volume", f"vol_sma{size}")},
    ]


def phase_label() -> Column:
    """Classify the market phase from ``close``, ``sma_50``, ``sma_200`` and ``rsi``.

    While ``sma_200`` is null, the close is treated as not above it, so a ticker with a short history can still be
    labelled ``Markdown``.
    """
    return expr("""
        CASE WHEN close > sma_200 THEN
                 CASE WHEN rsi > 70 THEN 'Distribution'
                      WHEN rsi >= 50 AND sma_50 > sma_200 THEN 'Markup'
                      ELSE 'Transition' END
             WHEN rsi < 40 THEN 'Markdown'
             WHEN rsi <= 50 THEN 'Accumulation'
             ELSE 'Transition'
        END""")


def cycle_phase() -> Steps:
    """Compute the market phase and its three input indicators."""
    return [*merge_steps(sma(50), sma(200), rsi()), {"cycle_phase": phase_label()}]


def with_all_indicators(bars_df: DataFrame) -> DataFrame:
    """Add all indicators, skipping the three volume indicators if there is no ``volume`` column."""
    volume_steps = (
        [on_balance_volume(), volume_ratio()] if "volume" in bars_df.columns else []
    )
    enriched_df = with_steps(
        bars_df,
        cycle_phase(),
        ema(),
        macd(),
        bands(),
        drawdown(),
        daily_return(),
        *volume_steps,
    )
    return enriched_df.select(
        *bars_df.columns,
        *["sma_50", "sma_200", "ema_21", "rsi"],
        *MACD_COLUMNS,
        *BAND_COLUMNS,
        *(VOLUME_COLUMNS if volume_steps else []),
        *["drawdown", "daily_return", "cycle_phase"],
    )


def latest_indicators(bars_df: DataFrame) -> DataFrame:
    """Return the latest ``with_all_indicators`` row per ticker, plus ``n_bars`` and the all-time ``max_drawdown``.

    Only cumulative metrics use the full history. The expensive sliding windows are evaluated on just the last
    ``LONGEST_FRAME`` bars, which is all the latest row needs.
    """
    full_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history_steps = [
        {
            "n_bars": count("*").over(full_window),
            "position": row_number().over(ticker_window()),
        },
        {"max_drawdown": F.min("drawdown").over(full_window)},
    ]
    has_volume = "volume" in bars_df.columns
    history_df = with_steps(
        bars_df,
        history_steps,
        ema(),
        macd(),
        drawdown(),
        on_balance_volume() if has_volume else [],
    )
    recent_df = history_df.filter(f"position > n_bars - {LONGEST_FRAME}")
    enriched_df = with_steps(
        recent_df,
        cycle_phase(),
        bands(),
        daily_return(),
        volume_ratio() if has_volume else [],
    )
    return enriched_df.filter("position = n_bars").drop("position")
