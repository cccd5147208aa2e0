"""Streaming jobs that ingest Parquet files from ``landing_dir`` and write tables to ``output_dir``.

Each job runs until all available files are processed or, if ``poll_every`` is set, until it is stopped. When
restarted with the same ``output_dir``, it resumes from its checkpoint.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.policy.corpus import FIRST_YEAR, LAST_YEAR, SiteRules
from ledgerloom.plans.policy.wording import Keywords, TextRules
from ledgerloom.plans.results import JobResult, finish_job
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.arrivals import FileStreamSource
from ledgerloom.streaming.bars import (
    indicator_snapshots_table,
    start_indicator_snapshots_stream,
)
from ledgerloom.streaming.corpus import start_corpus_refresh_stream, read_corpus
from ledgerloom.streaming.sales import start_daily_revenue_stream, daily_revenue_table
from ledgerloom.streaming.statements import (
    start_statement_signals_stream,
    read_statement_signals,
)


def follow_statements(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
    rules: TextRules = TextRules(),
) -> JobResult:
    """Score incoming statements with the keywords in ``data_dir`` and append them to the output table."""
    keywords = Keywords.from_table(read_table(spark, data_dir, "policy_terms"))
    source = FileStreamSource(landing_dir, files_per_batch, poll_every)
    progress = _await_termination(
        start_statement_signals_stream(spark, source, keywords, output_dir, rules)
    )
    return finish_job(
        "follow statements", read_statement_signals(spark, output_dir), **progress
    )


def follow_pages(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    site: SiteRules = SiteRules(),
) -> JobResult:
    """Update the statements and pending links for index pages in the given year range as crawled pages arrive.

    Each combination of year range and site rules has its own table, backfilled from the first file in ``landing_dir``.
    """
    corpus_dir = f"{output_dir}/live_corpus/{first_year}_{last_year}_{site.label()}"
    source = FileStreamSource(landing_dir, files_per_batch, poll_every)
    progress = _await_termination(
        start_corpus_refresh_stream(
            spark, source, corpus_dir, first_year, last_year, site
        )
    )
    return finish_job(
        "follow pages", read_corpus(spark, corpus_dir), ("stmt_date", "url"), **progress
    )


def follow_bars(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> JobResult:
    """Update each ticker's stored indicators and cycle phase as price bar deliveries arrive."""
    progress = _await_termination(
        start_indicator_snapshots_stream(
            spark,
            FileStreamSource(landing_dir, files_per_batch, poll_every),
            output_dir,
        )
    )
    return finish_job(
        "follow bars", indicator_snapshots_table(spark, output_dir).read(), **progress
    )


def follow_sales(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> JobResult:
    """Update the stored daily quantity and revenue per item as transactions arrive."""
    progress = _await_termination(
        start_daily_revenue_stream(
            spark,
            FileStreamSource(landing_dir, files_per_batch, poll_every),
            output_dir,
        )
    )
    return finish_job(
        "follow sales", daily_revenue_table(spark, output_dir).read(), **progress
    )


def _await_termination(query: StreamingQuery) -> dict:
    query.awaitTermination()
    batch_ids = [
        progress.batchId for progress in query.recentProgress if progress.numInputRows
    ]
    return {"last_batch": max(batch_ids, default=None)}
