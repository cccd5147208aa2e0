"""Helpers for building small test inputs and collecting results."""

from collections.abc import Iterable
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators import cleaning, correlation, joins
from ledgerloom.plans.policy.wording import Keywords
from ledgerloom.sources.tables import SCHEMAS

# Synthetic keywords. Some are substrings of other words or terms, and one appears in two categories.
KEYWORDS = Keywords(
    hawkish=["hike rates", "boom"],
    dovish=["ate", "doubts"],
    uncertainty=["doubt", "doubts"],
)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or the name of a source table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_source_table(
    data_dir: Path,
    table_name: str,
    rows: Iterable[tuple | dict],
    file_stem: str | None = None,
) -> str:
    """Write one Parquet file for a source table and return its directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        data_dir / f"{file_stem or table_name}.parquet",
    )
    return str(data_dir)


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the ``order_by`` columns if any are given."""
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda row: [row[key] for key in order_by])
    ]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def day(number: int) -> date:
    """Convert a day number to a date, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=number)


def make_bar_delivery(
    ticker: str,
    number: int,
    close: float | None,
    volume: float | None = 1.0,
    late: int = 0,
) -> dict:
    """Build a price bar for day ``number``, fetched the next day plus a delay of ``late`` days."""
    fetched_at = datetime.combine(day(number + 1 + late), datetime.min.time())
    return {
        "ticker": ticker,
        "bar_date": day(number),
        "close": close,
        "volume": volume,
        "fetched_at": fetched_at,
    }


@contextmanager
def as_if_huge(spark: SparkSession):
    """Force the large-data code paths: no broadcast joins, multi-partition sorts, and tiny block and tile sizes."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with (
            patch.multiple(joins, BROADCAST_BYTES=0, HOT_KEYS=2),
            patch.multiple(cleaning, COPIES_PER_BLOCK=3),
            patch.multiple(correlation, SERIES_PER_TILE=2),
        ):
            yield
    finally:
        for name in settings:
            spark.conf.unset(name)
