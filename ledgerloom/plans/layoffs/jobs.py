"""Layoff jobs that read raw reports from ``data_dir`` and write tables to ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.cleaning import find_duplicate_rows
from ledgerloom.operators.merging import insert_new_rows
from ledgerloom.plans.layoffs.cleaning import clean_reports
from ledgerloom.plans.layoffs.reports import totals_by_dimension
from ledgerloom.plans.results import JobResult, compute_metrics, finish_job
from ledgerloom.sources.batches import split_by_arrival
from ledgerloom.sources.store import StoredTable
from ledgerloom.sources.tables import read_table


def clean_layoffs(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Snapshot the raw reports, record duplicates and write the cleaned staging table.

    Duplicate detection and cleaning both read the snapshot, so they stay consistent while new reports arrive.
    Duplicates are reported, not removed. A rerun overwrites all three tables.
    """
    snapshot = StoredTable(spark, f"{output_dir}/layoffs_raw_copy")
    snapshot.replace(read_table(spark, data_dir, "layoff_reports"))
    raw = snapshot.read()

    duplicates = StoredTable(spark, f"{output_dir}/layoffs_repeated")
    duplicates.replace(find_duplicate_rows(raw))
    metrics = compute_metrics(
        duplicates.read(),
        repeated_reports="count(1)",
        surplus_copies="coalesce(sum(n_copies - 1), 0)",
    )
    return finish_job("clean layoffs", _stage_reports(raw, output_dir), **metrics)


def report_layoffs(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Clean the raw reports into the staging table and write ranked totals for each dimension."""
    staged = _stage_reports(read_table(spark, data_dir, "layoff_reports"), output_dir)
    totals = StoredTable(spark, f"{output_dir}/layoffs_totals")
    totals.replace(totals_by_dimension(staged))
    return finish_job("report layoffs", totals.read(), table=totals.path)


def merge_layoffs(
    spark: SparkSession, data_dir: str, output_dir: str, n_batches: int = 1
) -> JobResult:
    """Clean incoming reports and insert those not already in the target table.

    A large backlog can be split into ``n_batches`` by ``date_added``; each batch is committed separately.
    """
    table = StoredTable(
        spark, f"{output_dir}/layoffs_merged", part="coalesce(year(date_added), 0)"
    )
    batches = split_by_arrival(
        read_table(spark, data_dir, "layoff_reports"), "date_added", n_batches
    )
    for batch in batches:
        insert_new_rows(table, clean_reports(batch))
    return finish_job("merge layoffs", table.read(), batches=len(batches))


def _stage_reports(raw: DataFrame, output_dir: str) -> DataFrame:
    staging = StoredTable(raw.sparkSession, f"{output_dir}/layoffs_staging")
    staging.replace(clean_reports(raw))
    return staging.read()
