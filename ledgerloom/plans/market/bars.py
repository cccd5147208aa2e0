"""Reduce raw price feed records, including duplicates and restatements, to one bar per ticker and day."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.cleaning import get_latest_records, nan_to_null
from ledgerloom.sources.tables import read_table, task_count

BAR_KEY = ["ticker", "bar_date"]
BAR_VALUES = ["open", "high", "low", "close", "volume"]
BARS_PER_TASK = 150_000
IS_TRADED = "{close} > 0 AND {close} < double('Infinity')"


def deduplicate_bars(deliveries: DataFrame) -> DataFrame:
    """Keep the latest record for each bar, even if its values are null, and convert NaN to null.

    Records are partially aggregated before the shuffle. The result has at most one row per ticker and day, so
    downstream work per ticker is bounded by the number of days, however many duplicates the feed sent.
    """
    return nan_to_null(
        get_latest_records(_drop_null_keys(deliveries), BAR_KEY, "fetched_at").drop(
            "fetched_at"
        )
    )


def _drop_null_keys(deliveries: DataFrame) -> DataFrame:
    """Drop null keys up front. Joins would infer this filter on only some plan branches, preventing shuffle reuse."""
    return deliveries.filter("ticker IS NOT NULL AND bar_date IS NOT NULL")


def merge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Merge records into one row per bar, keeping the latest values and the earliest ``first_fetched_at``."""
    return get_latest_records(
        deliveries, BAR_KEY, "fetched_at", first_fetched_at=F.min("first_fetched_at")
    )


def filter_traded_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a finite, positive close. Only these are used for indicators and returns."""
    return bars.filter(IS_TRADED.format(close="close"))


def between(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Filter bars to dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return bars.filter(
        f"bar_date >= DATE '{start.isoformat()}' AND bar_date < DATE '{end.isoformat()}'"
    )


def repartition_by_ticker(bars: DataFrame, scan: DataFrame) -> DataFrame:
    """Repartition by ticker so all per-ticker operations share one shuffle, sized from the source file ``scan``.

    Bars are small but compute-heavy, so sizing partitions by shuffle bytes would leave cores idle. Window functions
    also sort each partition with all its derived columns, so partitions are capped at roughly ``BARS_PER_TASK`` rows.
    """
    return bars.repartition(
        max(task_count(scan), ceil(scan.count() / BARS_PER_TASK)), "ticker"
    )


def read_series(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    """Read deduplicated, traded bars for all tickers, selecting the ``values`` columns (``close`` by default)."""
    deliveries = read_table(spark, data_dir, "price_bars")
    return repartition_by_ticker(
        filter_traded_bars(deduplicate_bars(deliveries)).select(
            *BAR_KEY, *(values or ["close"])
        ),
        deliveries,
    )
