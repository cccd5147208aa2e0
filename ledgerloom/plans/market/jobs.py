"""Market jobs that read landed data from ``data_dir`` and write tables to ``output_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.operators.cleaning import nan_to_null
from ledgerloom.operators.merging import upsert
from ledgerloom.plans.market.bars import (
    BAR_KEY,
    BAR_VALUES,
    between,
    repartition_by_ticker,
    deduplicate_bars,
    merge_deliveries,
    read_series,
    filter_traded_bars,
)
from ledgerloom.plans.market.comparisons import (
    MarketTables,
    compare_assets,
    build_market_tables,
)
from ledgerloom.plans.market.portfolio import backtest_phase_portfolios
from ledgerloom.plans.market.studies import returns_by_phase
from ledgerloom.plans.results import JobResult, finish_job
from ledgerloom.sources.batches import split_by_arrival
from ledgerloom.sources.store import StoredTable, month_partition_expr
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.workspace import checkpoint

# Default study period; the end date is exclusive.
STUDY_START = date(2018, 1, 1)
STUDY_END = date(2024, 12, 31)

# Hash-partition by ticker. Large partitions are split into files by ticker range, so a few partitions are enough.
TICKER_PARTITION_EXPR = "pmod(xxhash64(ticker), 8)"


def _get_period_history_table(
    spark: SparkSession, output_dir: str, start: date, end: date
) -> StoredTable:
    """Return the period's bars table. Each period has its own table, so bars are never reused across periods."""
    return StoredTable(
        spark,
        f"{output_dir}/bars/{start}_{end}",
        part=TICKER_PARTITION_EXPR,
        sort_by=BAR_KEY,
    )


def ingest_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start: date = STUDY_START,
    end: date = STUDY_END,
) -> JobResult:
    """Ingest the period's bars for listed assets that are not yet stored, and return all stored bars.

    An asset counts as stored only after its write is committed, so rerunning resumes an interrupted run.
    """
    history_table = _get_period_history_table(spark, output_dir, start, end)
    pending_df = read_table(spark, data_dir, "assets").select(
        "ticker", "asset", "market"
    )
    raw_bars_df = between(read_table(spark, data_dir, "price_bars"), start, end)
    table_exists = history_table.exists()
    if table_exists:
        pending_df = checkpoint(
            pending_df.join(
                history_table.read().select("ticker").distinct(), "ticker", "left_anti"
            )
        )
        raw_bars_df = raw_bars_df.join(pending_df, "ticker", "left_semi")
        if raw_bars_df.isEmpty():
            return finish_job(
                "ingest bars", history_table.read(), reused=True, extended=False
            )

    new_bars_df = (
        deduplicate_bars(raw_bars_df)
        .join(pending_df, "ticker")
        .select(*pending_df.columns, "bar_date", *BAR_VALUES)
    )
    history_table.append(new_bars_df)
    return finish_job(
        "ingest bars", history_table.read(), reused=table_exists, extended=True
    )


def read_asset(
    spark: SparkSession,
    output_dir: str,
    ticker: str,
    start: date = STUDY_START,
    end: date = STUDY_END,
) -> DataFrame:
    """Read one asset's stored bars, pruning to the partition and row groups that contain it."""
    ticker_df = spark.range(1, numPartitions=1).select(lit(ticker).alias("ticker"))
    return (
        _get_period_history_table(spark, output_dir, start, end)
        .read_parts_of(ticker_df)
        .filter(col("ticker") == ticker)
    )


def study_phases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start: date = STUDY_START,
    end: date = STUDY_END,
) -> JobResult:
    """Ingest or reuse the period's bars, then write each asset's returns by cycle phase."""
    ingest_result = ingest_bars(spark, data_dir, output_dir, start, end)
    study_table = StoredTable(spark, f"{output_dir}/phase_returns/{start}_{end}")
    study_table.replace(
        returns_by_phase(
            repartition_by_ticker(
                filter_traded_bars(ingest_result.rows), ingest_result.rows
            )
        )
    )
    return finish_job("study phases", study_table.read(), **ingest_result.report)


def get_comparison_table(
    spark: SparkSession,
    output_dir: str,
    name: str,
    start: date = STUDY_START,
    end: date = STUDY_END,
) -> StoredTable:
    """Return a period's ``compare_markets`` output table. ``name`` is ``assets`` or a ``MarketTables`` field."""
    return StoredTable(spark, f"{output_dir}/comparison/{start}_{end}/{name}")


def compare_markets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start: date = STUDY_START,
    end: date = STUDY_END,
) -> JobResult:
    """Write the period's price, return, volatility and correlation tables, and use them to compare all assets.

    Bars are ingested first unless already stored. No data outside the period is used, even for the long moving
    averages that determine the phase. A rerun overwrites each table.
    """
    ingest_result = ingest_bars(spark, data_dir, output_dir, start, end)
    assets_df = read_table(spark, data_dir, "assets")
    bars_df = repartition_by_ticker(
        filter_traded_bars(ingest_result.rows).select(*BAR_KEY, "close"),
        ingest_result.rows,
    )

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        table = get_comparison_table(spark, output_dir, name, start, end)
        table.replace(df)
        return table.read()

    tables = MarketTables(
        *map(
            write_and_reload,
            MarketTables._fields,
            build_market_tables(bars_df, assets_df),
        )
    )
    comparison_df = write_and_reload(
        "assets", compare_assets(bars_df, assets_df, tables)
    )
    return finish_job(
        "compare markets", comparison_df, ("market", "ticker"), **ingest_result.report
    )


def backtest_phases(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Backtest one portfolio per benchmark, allocated by its cycle phase, and write the daily results."""
    portfolio_table = StoredTable(spark, f"{output_dir}/phase_portfolios")
    portfolio_table.replace(
        backtest_phase_portfolios(
            read_series(spark, data_dir), read_table(spark, data_dir, "assets")
        )
    )
    return finish_job(
        "backtest phases", portfolio_table.read(), BAR_KEY, table=portfolio_table.path
    )


def get_price_history_table(
    spark: SparkSession, output_dir: str, months_per_part: int = 1
) -> StoredTable:
    """Return the target table of ``upsert_bars``. Most updates touch only its latest partition."""
    partition_expr = month_partition_expr("bar_date", months_per_part)
    return StoredTable(
        spark, f"{output_dir}/price_history", part=partition_expr, sort_by=BAR_KEY
    )


def merge_bars(history_table: StoredTable, updates_df: DataFrame) -> None:
    """Upsert new and restated bars. An older version never overwrites a newer one."""
    upsert(
        history_table,
        nan_to_null(updates_df).withColumn("first_fetched_at", col("fetched_at")),
        merge_deliveries,
    )


def upsert_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    n_batches: int = 1,
    months_per_part: int = 1,
) -> JobResult:
    """Upsert newly landed bars into the price history table.

    A large backlog can be split into ``n_batches`` by ``fetched_at``; each batch is committed separately.
    """
    history_table = get_price_history_table(spark, output_dir, months_per_part)
    batches = split_by_arrival(
        read_table(spark, data_dir, "price_bars"), "fetched_at", n_batches
    )
    for batch_df in batches:
        merge_bars(history_table, batch_df)
    return finish_job("upsert bars", history_table.read(), batches=len(batches))
