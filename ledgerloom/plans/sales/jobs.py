"""Sales jobs that read point-of-sale CSV files from ``export_dir`` and write results to ``output_dir``."""

from pyspark.sql import SparkSession

from ledgerloom.plans.results import JobResult, compute_metrics, finish_job
from ledgerloom.plans.sales.export import parse_export, read_export
from ledgerloom.plans.sales.repair import (
    data_quality_aggregates,
    repair_log,
    repair_sales,
)
from ledgerloom.plans.sales.reports import dashboard
from ledgerloom.sources.store import CsvExport, StoredTable


def clean_sales(spark: SparkSession, export_dir: str, output_dir: str) -> JobResult:
    """Repair the export and write it as CSV with headers, replacing the previous run's output.

    The report counts the remaining missing or flagged values and states whether transaction IDs are unique.
    """
    csv_output = CsvExport(spark, f"{output_dir}/sales_clean")
    csv_output.replace(repair_sales(parse_export(read_export(spark, export_dir))))
    cleaned = csv_output.read()
    duplicate_count_sql = "count_if(txn_id IS NOT NULL AND n_rows > 1)"
    metrics_by_id = cleaned.groupBy("txn_id").agg(*data_quality_aggregates(cleaned))
    total_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in metrics_by_id.drop("txn_id").columns
    }
    report = compute_metrics(
        metrics_by_id,
        **total_exprs,
        repeated_ids=duplicate_count_sql,
        ids_unique=f"{duplicate_count_sql} = 0",
    )
    return finish_job("clean sales", cleaned, **report, folder=csv_output.folder())


def audit_sales(spark: SparkSession, export_dir: str, output_dir: str) -> JobResult:
    """Write an audit log of the repair outcome for each missing value, and count the outcomes by field."""
    log_table = StoredTable(spark, f"{output_dir}/sales_repair_log")
    log_table.replace(repair_log(parse_export(read_export(spark, export_dir))))
    outcome_counts: dict[str, dict[str, int]] = {}
    for field, outcome, n_values in sorted(
        log_table.read().groupBy("field", "outcome").count().collect()
    ):
        outcome_counts.setdefault(field, {})[outcome] = n_values
    return finish_job(
        "audit sales",
        log_table.read(),
        ("txn_id", "field"),
        outcomes=outcome_counts,
        table=log_table.path,
    )


def build_dashboard(spark: SparkSession, export_dir: str, output_dir: str) -> JobResult:
    """Repair the export once and write the metrics for the four dashboard panels."""
    dashboard_table = StoredTable(spark, f"{output_dir}/sales_dashboard")
    dashboard_table.replace(
        dashboard(repair_sales(parse_export(read_export(spark, export_dir))))
    )
    return finish_job(
        "sales dashboard", dashboard_table.read(), table=dashboard_table.path
    )
