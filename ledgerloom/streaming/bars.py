"""Incrementally update each ticker's latest indicators from a stream of price bar deliveries.

State per ticker is bounded. Deliveries from the last ``LATE_DATA_DAYS`` days are buffered as is, so new, late,
restated and retracted bars in that window can be merged directly. Older bars are finalized: compacted into running
aggregates plus the closes needed by the longest sliding window. A ticker is recomputed from the stored history only
when a delivery arrives for a finalized date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_sub,
    expr,
    inline,
    posexplode_outer,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.cleaning import get_latest_records, nan_to_null
from ledgerloom.operators.joins import semi_join
from ledgerloom.operators.rolling import with_steps
from ledgerloom.operators.smoothing import macd_from_ema_residuals, next_ema_residual
from ledgerloom.plans.market import indicators
from ledgerloom.plans.market.bars import BAR_KEY, IS_TRADED
from ledgerloom.sources.store import StoredTable, month_partition_expr
from ledgerloom.sources.workspace import checkpoint
from ledgerloom.streaming.arrivals import FileStreamSource

COLUMNS = [
    *["ticker", "bar_date", "n_bars", "close"],
    *[
        "sma_50",
        "sma_200",
        "ema_21",
        "rsi",
        "macd",
        "macd_signal",
        "bb_pct",
        "obv",
        "drawdown",
        "cycle_phase",
    ],
]
LATE_DATA_DAYS = 60
DELIVERY_COLUMNS = ["bar_date", "close", "volume", "fetched_at"]
MACD_SPANS = (indicators.MACD_FAST, indicators.MACD_SLOW, indicators.MACD_SIGNAL)

# (initial value, update expression) per accumulator. ``so_far`` is the previous state and ``bar`` is the next bar.
STATE_ACCUMULATORS = {
    "n_bars": ("0L", "so_far.n_bars + 1"),
    "last_date": ("date(NULL)", "bar.bar_date"),
    "last_close": ("double(NULL)", "bar.close"),
    "last_volume": ("double(NULL)", "bar.volume"),
    "peak": ("double(NULL)", "greatest(so_far.peak, bar.close)"),
    "balance": (
        "0D",
        "so_far.balance + coalesce(nullif(signum(bar.close - so_far.last_close), 0) * bar.volume, 0)",
    ),
} | {
    f"trail_{span}": (
        "0D",
        next_ema_residual(
            f"so_far.trail_{span}", "coalesce(bar.close - so_far.last_close, 0)", span
        ),
    )
    for span in (indicators.EMA_SPAN, *MACD_SPANS)
}


def indicator_snapshots_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the snapshot table, which has one row per ticker with the indicators of its latest traded bar."""
    return StoredTable(spark, f"{output_dir}/indicator_snapshots")


def _advanced(condition: str) -> dict[str, Column]:
    """Return ``running`` and ``closes`` updated with the traded bars in ``open`` that match ``condition``."""
    bars_sql = (
        f"filter(open, bar -> {condition} AND {IS_TRADED.format(close='bar.close')})"
    )
    initial_sql, update_sql = (
        ", ".join(f"{exprs[i]} AS {name}" for name, exprs in STATE_ACCUMULATORS.items())
        for i in (0, 1)
    )
    return {
        "running": expr(
            f"aggregate({bars_sql}, coalesce(running, struct({initial_sql})), (so_far, bar) -> struct({update_sql}))"
        ),
        # Ordered newest first.
        "closes": expr(
            f"slice(reverse({bars_sql}.close) || coalesce(closes, array()), 1, {indicators.LONGEST_FRAME})"
        ),
    }


def _update_states(deliveries: DataFrame, states: DataFrame) -> DataFrame:
    """Upsert deliveries for non-finalized dates into each ticker's state and finalize bars past the late-data window."""
    latest_bars = get_latest_records(
        deliveries.unionByName(states.select("ticker", inline("open"))),
        BAR_KEY,
        "fetched_at",
    )
    buffers = latest_bars.groupBy("ticker").agg(
        sort_array(collect_list(struct(*DELIVERY_COLUMNS))).alias("open"),
        date_sub(F.max("bar_date"), LATE_DATA_DAYS).alias("settled_until"),
    )
    retained_bars = expr("filter(open, bar -> bar.bar_date > settled_until)")
    joined = buffers.join(
        states.select("ticker", "running", "closes"), "ticker", "left"
    )
    return joined.withColumns(
        _advanced("bar.bar_date <= settled_until") | {"open": retained_bars}
    )


def _build_snapshots(states: DataFrame) -> DataFrame:
    """Compute the indicators for each ticker's latest traded bar, omitting tickers that have none."""
    current = states.withColumns(_advanced("true"))
    current = current.select(
        "ticker", "running", posexplode_outer("closes").alias("age", "close")
    )
    # Window frames are row-based, so earlier closes only need synthetic dates that preserve their order.
    recent_bars = current.withColumn("bar_date", date_sub("running.last_date", "age"))
    latest = (
        with_steps(recent_bars, indicators.cycle_phase(), indicators.bands())
        .filter("age = 0")
        .select("*", "running.*")
    )
    derived_columns = macd_from_ema_residuals("trail_{}".format, *MACD_SPANS) | {
        "ema_21": col("close") - col(f"trail_{indicators.EMA_SPAN}"),
        "obv": expr("if(last_volume IS NULL, NULL, balance)"),
        "drawdown": expr("(close / peak - 1) * 100"),
    }
    return latest.withColumns(derived_columns).select(*COLUMNS)


def _overwrite_tickers(
    table: StoredTable, updates: DataFrame, tickers: DataFrame
) -> None:
    table.replace(
        updates.unionByName(table.read().join(tickers, "ticker", "left_anti"))
        if table.exists()
        else updates
    )


def process_bar_batch(batch_df: DataFrame, output_dir: str) -> None:
    """Append a micro-batch to the history and refresh its tickers, dropping the snapshot of any with no traded bar.

    Retries are safe: a replayed batch only adds duplicate deliveries, which are deduplicated on merge.
    """
    spark = batch_df.sparkSession
    deliveries = checkpoint(
        nan_to_null(
            get_latest_records(
                batch_df.select("ticker", *DELIVERY_COLUMNS), BAR_KEY, "fetched_at"
            )
        )
    )
    history = StoredTable(
        spark,
        f"{output_dir}/deliveries",
        part=month_partition_expr("bar_date", 12),
        sort_by=BAR_KEY,
    )
    history.append(deliveries)

    state_table = StoredTable(spark, f"{output_dir}/indicator_states")
    affected_tickers = checkpoint(
        deliveries.groupBy("ticker").agg(F.min("bar_date").alias("first_day"))
    )
    if state_table.exists():
        states = state_table.read().join(affected_tickers, "ticker")
        stale_states = states.filter("first_day <= settled_until")
        states = states.filter("first_day > settled_until")
        if not stale_states.isEmpty():
            deliveries = deliveries.unionByName(
                semi_join(history.read(), stale_states, "ticker")
            )
    else:
        empty_state_exprs = [
            "ticker",
            f"array(struct({', '.join(DELIVERY_COLUMNS)})) AS open",
            "NULL AS running",
            "NULL AS closes",
        ]
        deliveries, states = history.read(), deliveries.selectExpr(
            *empty_state_exprs
        ).limit(0)

    new_states = checkpoint(_update_states(deliveries, states))
    _overwrite_tickers(state_table, new_states, affected_tickers)
    _overwrite_tickers(
        indicator_snapshots_table(spark, output_dir),
        _build_snapshots(new_states),
        new_states.select("ticker"),
    )


def start_indicator_snapshots_stream(
    spark: SparkSession, source: FileStreamSource, output_dir: str
) -> StreamingQuery:
    """Start a streaming query that updates the indicator snapshots from each micro-batch of deliveries."""
    writer = source.read(spark, "price_bars").writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _batch_id: process_bar_batch(batch_df, output_dir)
    )
    return source.start(writer, f"{output_dir}/progress/indicator_snapshots")
