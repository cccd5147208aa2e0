"""Replay the source tables in ``data_dir`` through the streaming jobs and return their output."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.workspace import new_scratch_path
from ledgerloom.streaming import jobs
from ledgerloom.streaming.arrivals import replay_as_stream


def stream_statement_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all statements and return the counts, flags and stance computed for each on arrival."""
    source = replay_as_stream(
        spark, data_dir, "statements", new_scratch_path(spark, "landing")
    )
    output_dir = new_scratch_path(spark, "stream")
    return jobs.follow_statements(
        spark, source.folder, data_dir, output_dir, source.files_per_batch
    ).rows


def stream_corpus_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all crawled pages and return each linked statement with its status and, if collected, its full text."""
    source = replay_as_stream(
        spark, data_dir, "crawled_pages", new_scratch_path(spark, "landing")
    )
    return jobs.follow_pages(
        spark, source.folder, new_scratch_path(spark, "stream"), source.files_per_batch
    ).rows


def stream_indicator_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all price bar deliveries and return each ticker's latest indicators and cycle phase."""
    source = replay_as_stream(
        spark, data_dir, "price_bars", new_scratch_path(spark, "landing")
    )
    return jobs.follow_bars(
        spark, source.folder, new_scratch_path(spark, "stream"), source.files_per_batch
    ).rows


def stream_sales_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all transactions and return the daily quantity and revenue per item."""
    source = replay_as_stream(
        spark, data_dir, "cafe_transactions", new_scratch_path(spark, "landing")
    )
    return jobs.follow_sales(
        spark, source.folder, new_scratch_path(spark, "stream"), source.files_per_batch
    ).rows
