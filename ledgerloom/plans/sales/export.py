"""Read, parse and profile the point-of-sale (POS) export, which has nine string fields per item sold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, count, trunc

from ledgerloom.functions.parsing import (
    blank_to_null,
    parse_amount,
    parse_date,
    parse_prefixed_id,
    parse_whole_amount,
)
from ledgerloom.operators.profiling import describe_text
from ledgerloom.sources.csv_files import read_csv
from ledgerloom.sources.workspace import checkpoint

# Sentinels that the POS system writes when it cannot record a value.
PLACEHOLDERS = ["ERROR", "UNKNOWN"]

TEXT_FIELDS = [
    "txn_id",
    "item",
    "quantity",
    "unit_price",
    "total",
    "payment_method",
    "location",
    "txn_date",
]
FIELDS = [*TEXT_FIELDS, "customer_id"]


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers, loading every field as a string so that malformed values cannot fail the scan.

    Fields are matched by position. POS systems without loyalty cards may omit the last field, ``customer_id``.
    """
    return read_csv(spark, path, ", ".join(f"{name} string" for name in FIELDS))


def parse_export(raw: DataFrame) -> DataFrame:
    """Parse the fields that are present. Empty and malformed values become null; string fields keep placeholders."""
    parsers = {
        "txn_id": parse_prefixed_id,
        "item": blank_to_null,
        "quantity": parse_whole_amount,
        "unit_price": parse_amount,
        "total": parse_amount,
        "payment_method": blank_to_null,
        "location": blank_to_null,
        "txn_date": parse_date,
        "customer_id": lambda name: col(name).try_cast("bigint"),
    }
    return raw.withColumns(
        {name: parse(name) for name, parse in parsers.items() if name in raw.columns}
    )


def aggregate_export(raw: DataFrame, by_month: bool = False) -> DataFrame:
    """Group the export by item and amounts, count each group's rows as ``n_copies`` and parse the result.

    The repair depends only on these fields, which typically have just a few thousand distinct combinations. A report
    that needs no other field can scan the export once, then parse and repair only this aggregate. With ``by_month``,
    rows are also grouped by ``month``, the transaction date truncated to the first of the month.
    """
    month_columns = (
        [trunc(parse_date("txn_date"), "month").alias("month")] if by_month else []
    )
    aggregated = raw.groupBy(
        "item", "quantity", "unit_price", "total", *month_columns
    ).agg(count("*").alias("n_copies"))
    return parse_export(checkpoint(aggregated))


def profile_export(raw: DataFrame) -> DataFrame:
    """Profile the completeness and cardinality of each text field. Empty strings count as missing."""
    return describe_text(raw.replace("", None, TEXT_FIELDS), TEXT_FIELDS, PLACEHOLDERS)


def estimate_distinct_counts(raw: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimate distinct transaction IDs and customers per raw item. Only fixed-size sketches are shuffled."""
    return raw.groupBy("item").agg(
        count("*").alias("n_rows"),
        approx_count_distinct("txn_id", relative_error).alias("approx_txn_ids"),
        approx_count_distinct("customer_id", relative_error).alias("approx_customers"),
    )
