"""Join policy statements to the price movements of their market's assets.

Price metrics depend on the date rather than the statement, so they are computed once per ticker and day and then
equi-joined to statements. ``bars_df`` contains traded bars and ``assets_df`` maps each ticker to a market.
``statements_df`` is read twice; checkpoint it first if it has columns that are expensive to compute.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    last,
    lead,
    row_number,
    stddev_samp,
)

from ledgerloom.functions.numeric import label_by_threshold
from ledgerloom.operators.joins import fan_out, join_lookup
from ledgerloom.operators.ordered import RangePartitionedOrder
from ledgerloom.operators.rolling import with_steps
from ledgerloom.plans.market.comparisons import price_panel
from ledgerloom.plans.market.indicators import daily_return, ticker_window
from ledgerloom.sources.workspace import checkpoint

EVENT_WINDOW_DAYS = 3
HORIZONS = ["day0_ret", "fwd_ret", "pre_ret"]
MARKET_DATE_KEYS = ["market", "stmt_date"]


def _with_market(bars_df: DataFrame, assets_df: DataFrame) -> DataFrame:
    return bars_df.join(assets_df.select("ticker", "market"), "ticker")


def _explode_by_date(
    metrics_df: DataFrame, start_date_expr: str, end_date_expr: str, *columns: str
) -> DataFrame:
    """Explode each row into one row per ``stmt_date`` in its inclusive date range."""
    stmt_date_expr = (
        f"explode(sequence({start_date_expr}, {end_date_expr})) AS stmt_date"
    )
    return metrics_df.selectExpr("market", "ticker", *columns, stmt_date_expr)


def join_on_market_date(statements_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Join each statement to the rows of ``daily_df`` with the same market and date."""
    return fan_out(statements_df, daily_df, MARKET_DATE_KEYS, "doc_id")


def with_event_returns(
    statements_df: DataFrame,
    bars_df: DataFrame,
    assets_df: DataFrame,
    window_days: int = EVENT_WINDOW_DAYS,
    own_calendars: bool = False,
) -> DataFrame:
    """Return one row per statement and ticker in its market, with the ``event_outcomes`` for the statement date."""
    return join_on_market_date(
        statements_df, event_outcomes(bars_df, assets_df, window_days, own_calendars)
    )


def event_outcomes(
    bars_df: DataFrame,
    assets_df: DataFrame,
    window_days: int = EVENT_WINDOW_DAYS,
    own_calendars: bool = False,
) -> DataFrame:
    """Compute percentage returns around the ``anchor_date`` for each ticker and possible ``stmt_date``.

    The anchor is the first trading day on or after the date. Dates with no anchor, or with fewer than
    ``window_days`` prior trading days, are omitted. ``day0_ret`` and ``pre_ret`` end on the anchor and start one and
    ``window_days`` days earlier, respectively. ``fwd_ret`` ends ``window_days`` days after the anchor, or on the
    calendar's last day if that comes first.

    By default, days follow the market's shared trading calendar, so a return is null if the ticker did not trade on
    its start or end date. With ``own_calendars``, each ticker uses its own trading days instead.
    """
    panel_df = (
        _with_market(bars_df, assets_df)
        if own_calendars
        else price_panel(bars_df, assets_df, by_ticker=True)
    )
    windowed_df = panel_df.withColumns(
        {
            "position": row_number().over(ticker_window()),
            "day_before": lag("bar_date").over(ticker_window()),
            "before": lag("close").over(ticker_window()),
            "start": lag("close", window_days).over(ticker_window()),
            "after": last("close").over(ticker_window().rowsBetween(0, window_days)),
        }
    )
    return _explode_by_date(
        windowed_df.filter(col("position") > window_days),
        "day_before + 1",
        "bar_date",
        "bar_date AS anchor_date",
        "(close - before) / before * 100 AS day0_ret",
        "(after - close) / close * 100 AS fwd_ret",
        "(close - start) / start * 100 AS pre_ret",
    )


def with_realised_volatility(
    statements_df: DataFrame, bars_df: DataFrame, assets_df: DataFrame, n_bars: int = 5
) -> DataFrame:
    """Return one row per statement and ticker in its market, with the ``volatility`` of the next ``n_bars`` returns.

    A ticker must have a bar on or before the statement date and ``n_bars`` bars after it.
    """
    forward_window = ticker_window().rowsBetween(1, n_bars)
    volatility_df = with_steps(bars_df, daily_return()).withColumns(
        {
            "next_day": lead("bar_date").over(ticker_window()),
            "n_ahead": count("daily_return").over(forward_window),
            "volatility": stddev_samp("daily_return").over(forward_window),
        }
    )
    full_windows_df = _with_market(
        volatility_df.filter(col("n_ahead") == n_bars), assets_df
    )
    return join_on_market_date(
        statements_df,
        _explode_by_date(full_windows_df, "bar_date", "next_day - 1", "volatility"),
    )


def with_market_data(
    statements_df: DataFrame,
    bars_df: DataFrame,
    assets_df: DataFrame,
    window_days: int = EVENT_WINDOW_DAYS,
) -> DataFrame:
    """Return one row per statement that ``with_event_returns`` keeps, using only the trading calendar bounds."""
    calendars_df = (
        _with_market(bars_df, assets_df)
        .groupBy("market")
        .agg(expr("sort_array(collect_set(bar_date)) AS days"))
    )
    bounds_df = calendars_df.selectExpr(
        "market",
        f"try_element_at(days, {window_days}) AS _after",
        "array_max(days) AS _until",
    )
    in_range_df = join_lookup(statements_df, bounds_df, ["market"]).filter(
        "stmt_date > _after AND stmt_date <= _until"
    )
    return in_range_df.select(*statements_df.columns)


def with_previous_score(signals_df: DataFrame) -> DataFrame:
    """Add ``previous_score``, the score of the preceding statement in the same market, ordered by date and ID."""
    return RangePartitionedOrder(
        signals_df, ["market"], ["stmt_date", "doc_id"]
    ).previous("net_hawk_score", "previous_score")


def with_surprises(signals_df: DataFrame) -> DataFrame:
    """Label a statement as a surprise if its absolute score change exceeds ``sigma``.

    ``sigma`` is the sample standard deviation of the market's score changes. Scores have four decimal places, so
    changes are compared in integer units of 1e-4. This stops floating-point error from turning a change equal to
    ``sigma`` into a surprise.
    """
    scaled_change = expr("rint((net_hawk_score - previous_score) * 1e4)")
    changes_df = checkpoint(
        with_previous_score(signals_df).withColumn("_move", scaled_change)
    )
    variance_sql = "try_divide(count(_move) * sum(_move * _move) - pow(sum(_move), 2), count(_move) * (count(_move) - 1D))"
    stddev_df = changes_df.groupBy("market").agg(
        expr(f"sqrt(abs({variance_sql})) AS _sigma")
    )
    surprise_type = label_by_threshold(
        col("_move"), col("_sigma"), "Hawkish Surprise", "Dovish Surprise", "No Change"
    )
    return join_lookup(changes_df, stddev_df, ["market"]).select(
        *signals_df.columns,
        "previous_score",
        expr("_move / 1e4 AS score_change"),
        expr("_sigma / 1e4 AS sigma"),
        surprise_type.alias("surprise_type"),
    )
