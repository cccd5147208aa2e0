"""Sales queries over the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.sales import export, jobs, repair, reports
from ledgerloom.sources.csv_files import write_csv
from ledgerloom.sources.tables import read_table, rows_per_file
from ledgerloom.sources.workspace import new_scratch_path


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cafe_transactions")


def _load_parsed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.parse_export(_read_raw_sales(spark, data_dir))


def _load_repaired_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.repair_sales(_load_parsed_sales(spark, data_dir))


def _write_raw_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the raw sales rows unchanged in the point-of-sale CSV format and return the directory."""
    raw = _read_raw_sales(spark, data_dir)
    export_dir = new_scratch_path(spark, "till-export")
    write_csv(raw, export_dir, rows_per_file(raw))
    return export_dir


def sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the sales export from CSV with headers. Malformed values become null."""
    return export.parse_export(
        export.read_export(spark, _write_raw_csv(spark, data_dir))
    )


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV-to-CSV job that repairs prices, items, totals and quantities and flags suspect values."""
    return jobs.clean_sales(
        spark, _write_raw_csv(spark, data_dir), new_scratch_path(spark, "sales")
    ).rows


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top items, monthly revenue, payment counts and revenue by location."""
    return reports.dashboard(_load_repaired_sales(spark, data_dir))


def sales_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, placeholder, distinct and most frequent values of each raw text field."""
    return export.profile_export(_read_raw_sales(spark, data_dir))


def approx_sales_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transaction IDs and customers per raw item."""
    return export.estimate_distinct_counts(_read_raw_sales(spark, data_dir))


def sales_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices each item sold at and the number of items at each price, before any repair."""
    return repair.item_prices(_load_parsed_sales(spark, data_dir))


def sales_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the data quality issues left after repair and the prices that uniquely identify an item."""
    return repair.repair_summary(
        export.aggregate_export(_read_raw_sales(spark, data_dir))
    )


def sales_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by quantity and by revenue."""
    return reports.item_ranking(
        repair.repair_sales(export.aggregate_export(_read_raw_sales(spark, data_dir)))
    )


def sales_avg_transaction_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean spend per transaction."""
    return reports.average_transaction_value(_load_repaired_sales(spark, data_dir))


def sales_frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets, treating a customer's purchases on one day as a basket."""
    return reports.frequent_baskets(_load_repaired_sales(spark, data_dir))


def sales_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment loyalty card holders by recency, frequency and monetary value (RFM)."""
    return reports.rfm_segments(_load_repaired_sales(spark, data_dir))


def sales_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each item's monthly revenue and forecast the next month."""
    monthly_sales = export.aggregate_export(
        _read_raw_sales(spark, data_dir), by_month=True
    )
    return reports.forecast_revenue_trend(repair.repair_sales(monthly_sales), "month")


def sales_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each missing value with the rule that imputed it or the reason it could not be imputed."""
    return repair.repair_log(_load_parsed_sales(spark, data_dir))
