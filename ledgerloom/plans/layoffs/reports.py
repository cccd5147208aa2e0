"""Aggregations and rankings of cleaned layoff reports.

Null handling follows SQL conventions: nulls form their own group, a sum with no non-null values is null, and
nulls sort first in descending order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, expr, month, year

from ledgerloom.operators.cleaning import nan_to_null
from ledgerloom.operators.ordered import (
    top_values_per_group,
    with_rank,
    with_row_number,
)
from ledgerloom.sources.workspace import checkpoint


def summarise_reports(reports: DataFrame) -> DataFrame:
    """Return the row count, maximum layoff count and share, and date range."""
    return reports.selectExpr(
        "count(1) AS n_rows",
        "max(total_laid_off) AS max_laid_off",
        "max(share_laid_off) AS max_share",
        "min(layoff_date) AS first_date",
        "max(layoff_date) AS last_date",
    )


def rank_shutdowns(reports: DataFrame) -> DataFrame:
    """Return reports in which all staff were laid off, ranked by funds raised."""
    shutdowns = reports.filter("share_laid_off = 1").select(
        "company",
        "industry",
        "stage",
        "country",
        "layoff_date",
        "total_laid_off",
        "funds_raised",
    )
    return with_rank(nan_to_null(shutdowns), "funds_raised", "funds_rank")


def totals_by_dimension(reports: DataFrame) -> DataFrame:
    """Compute total layoffs and mean share by company, industry, country, stage, year and month of year in one scan.

    ``place`` orders years descending, months ascending and all other dimensions by total descending.
    """
    unpivoted = reports.selectExpr(
        """stack(6, 'company', company, 'industry', industry, 'country', country, 'stage', stage,
                 'year', string(year(layoff_date)), 'month', string(month(layoff_date))) AS (dimension, label)""",
        "total_laid_off",
        "double(share_laid_off * 10000) AS basis_points",
    ).filter("dimension != 'month' OR label IS NOT NULL")
    totals = unpivoted.groupBy("dimension", "label").agg(
        expr("sum(total_laid_off) AS total_laid_off"),
        expr("avg(basis_points) / 10000 AS avg_share"),
    )
    sort_key = expr(
        "CASE dimension WHEN 'year' THEN int(label) WHEN 'month' THEN -int(label) ELSE total_laid_off END"
    )
    order_by = [desc_nulls_first("weight"), asc_nulls_last("label")]
    return with_row_number(
        totals.withColumn("weight", sort_key), ["dimension"], order_by, "place"
    ).drop("weight")


def monthly_running_total(reports: DataFrame) -> DataFrame:
    """Compute the monthly and running layoff totals for each month with at least one report."""
    monthly = (
        reports.filter("layoff_date IS NOT NULL")
        .groupBy(year("layoff_date").alias("year"), month("layoff_date").alias("month"))
        .agg(F.sum("total_laid_off").alias("total_laid_off"))
    )
    # An unpartitioned window is safe here: the aggregation leaves one row per month regardless of input size.
    return monthly.withColumn(
        "running_total", F.sum("total_laid_off").over(Window.orderBy("year", "month"))
    )


def company_year_totals(reports: DataFrame) -> DataFrame:
    """Compute layoff totals by company and year, ranked across all companies and years."""
    return with_rank(
        _aggregate_by_company_year(reports), "total_laid_off", "overall_rank"
    )


def top_companies_per_year(reports: DataFrame, k: int = 5) -> DataFrame:
    """Return the companies with the top ``k`` layoff totals in each year, including ties."""
    top_companies = top_values_per_group(
        _aggregate_by_company_year(reports), ["year"], "total_laid_off", k, "ranking"
    )
    return top_companies.select("year", "company", "total_laid_off", "ranking")


def _aggregate_by_company_year(reports: DataFrame) -> DataFrame:
    grouped = reports.groupBy("company", year("layoff_date").alias("year"))
    return checkpoint(grouped.agg(F.sum("total_laid_off").alias("total_laid_off")))
