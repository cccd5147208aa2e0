"""Incrementally update daily quantity and revenue per item from transactions that may be duplicated or late.

There is no watermark, so deduplication must retain processed rows indefinitely. They are kept in a date-partitioned
table rather than in the state store: duplicates share a date, so a batch reads only the dates it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, sha2, struct, to_json, unhex, when
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.numeric import money_sum, decimal_sum
from ledgerloom.plans.sales.export import parse_export
from ledgerloom.plans.sales.repair import has_valid_item_name
from ledgerloom.sources.store import StoredTable, month_partition_expr
from ledgerloom.sources.workspace import checkpoint
from ledgerloom.streaming.arrivals import FileStreamSource

DAILY_REVENUE_KEYS = ["txn_date", "item"]


def deduplicate_sales(raw_df: DataFrame) -> DataFrame:
    """Parse and deduplicate transactions, dropping undated rows. ``digest`` is the SHA-256 of all raw fields.

    Only row-level repairs are applied, so totals do not depend on arrival order.
    """
    hashed_df = raw_df.withColumn(
        "digest", unhex(sha2(to_json(struct(*raw_df.columns)), 256))
    )
    sales = parse_export(hashed_df).select(
        "digest",
        "txn_date",
        when(has_valid_item_name(), col("item")).alias("item"),
        "quantity",
        expr("coalesce(total, quantity * unit_price) AS total"),
    )
    return sales.filter("txn_date IS NOT NULL").distinct()


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate sales by date and item. A total quantity that overflows 64 bits is null."""
    return sales.groupBy(*DAILY_REVENUE_KEYS).agg(
        count("*").alias("n_rows"),
        decimal_sum("quantity").try_cast("long").alias("quantity"),
        money_sum("total").alias("revenue"),
    )


def _date_partitioned_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark, path, part=month_partition_expr("txn_date"), sort_by=DAILY_REVENUE_KEYS
    )


def daily_revenue_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of daily totals as of the last completed batch."""
    return _date_partitioned_table(spark, f"{output_dir}/daily_revenue")


def process_sales_batch(batch_df: DataFrame, output_dir: str) -> None:
    """Append a micro-batch's new transactions and recompute the totals for its dates. Retries are idempotent."""
    incoming_sales = checkpoint(deduplicate_sales(batch_df))
    dates = checkpoint(incoming_sales.select("txn_date").distinct())
    # The number of distinct dates is bounded, and a literal IN list lets scans skip other dates within a partition.
    date_filter = f"txn_date IN ({', '.join(f'DATE {str(day)!r}' for (day,) in dates.collect()) or 'NULL'})"

    history = _date_partitioned_table(batch_df.sparkSession, f"{output_dir}/till_rows")
    existing_sales = (
        history.read_parts_of(dates).filter(date_filter)
        if history.exists()
        else incoming_sales.limit(0)
    )
    new_sales = checkpoint(
        incoming_sales.join(existing_sales.select("digest"), "digest", "left_anti")
    )
    history.append(new_sales)

    totals = daily_revenue(existing_sales.unionByName(new_sales))
    revenue_table = daily_revenue_table(batch_df.sparkSession, output_dir)
    if revenue_table.exists():
        totals = totals.unionByName(
            revenue_table.read_parts_of(dates).filter(f"NOT {date_filter}")
        )
    revenue_table.replace_parts(totals)


def start_daily_revenue_stream(
    spark: SparkSession, source: FileStreamSource, output_dir: str
) -> StreamingQuery:
    """Start a streaming query that updates daily revenue from each micro-batch of transactions."""
    writer = source.read(spark, "cafe_transactions").writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _batch_id: process_sales_batch(batch_df, output_dir)
    )
    return source.start(writer, f"{output_dir}/progress/daily_revenue")
