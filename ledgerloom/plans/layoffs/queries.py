"""Layoff queries over the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.cleaning import surplus_copies
from ledgerloom.plans.layoffs import cleaning, jobs, reports
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.workspace import new_scratch_path


def _read_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layoff_reports")


def _read_cleaned_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_reports(_read_raw_reports(spark, data_dir))


def layoffs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table of standardised reports with at least one non-null measure."""
    return jobs.clean_layoffs(spark, data_dir, new_scratch_path(spark, "layoffs")).rows


def layoffs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked totals by company, industry, country, funding stage, year and month of year."""
    return jobs.report_layoffs(spark, data_dir, new_scratch_path(spark, "layoffs")).rows


def layoffs_merge_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cleaned reports into a stored table in three batches and return the deduplicated rows."""
    return jobs.merge_layoffs(
        spark, data_dir, new_scratch_path(spark, "layoffs"), n_batches=3
    ).rows


def layoffs_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duplicates in the raw reports, excluding the first occurrence of each."""
    return surplus_copies(_read_raw_reports(spark, data_dir))


def layoffs_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw reports that are missing the industry or both measures."""
    return cleaning.find_missing_fields(_read_raw_reports(spark, data_dir))


def layoffs_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the raw company, industry and country columns."""
    return cleaning.count_spellings(_read_raw_reports(spark, data_dir))


def layoffs_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum layoff count, the maximum share laid off and the date range."""
    return reports.summarise_reports(_read_cleaned_reports(spark, data_dir))


def layoffs_shutdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies that laid off all staff, ranked by funds raised."""
    return reports.rank_shutdowns(_read_cleaned_reports(spark, data_dir))


def layoffs_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals with a running total over the full history."""
    return reports.monthly_running_total(_read_cleaned_reports(spark, data_dir))


def layoffs_company_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked layoff totals by company and year."""
    return reports.company_year_totals(_read_cleaned_reports(spark, data_dir))


def layoffs_top_companies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies with the top five layoff totals in each year."""
    return reports.top_companies_per_year(_read_cleaned_reports(spark, data_dir))
