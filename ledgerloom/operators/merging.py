"""Merge batches into a stored table, reading and rewriting only the affected partitions.

Every merge is idempotent, so an interrupted job can safely be rerun.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerloom.operators.joins import join_null_safe
from ledgerloom.sources.store import StoredTable


def insert_new_rows(table: StoredTable, batch: DataFrame) -> None:
    """Append the distinct rows of ``batch`` that are not already in the table, using null-safe equality."""
    new_rows = batch.distinct()
    if table.exists():
        new_rows = join_null_safe(
            new_rows, table.read_parts_of(batch), batch.columns, "left_anti"
        )
    table.append(new_rows)


def upsert(
    table: StoredTable, batch: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert ``batch`` into the table. ``deduplicate`` reduces the existing and incoming rows to one row per key."""
    if table.exists():
        batch = batch.unionByName(table.read_parts_of(batch))
    table.replace_parts(deduplicate(batch))
