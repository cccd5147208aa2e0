"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    struct,
)

from ledgerloom.sources.workspace import checkpoint, size_in_bytes

BROADCAST_BYTES = 64 * 2**20
HOT_KEYS = 10_000
SALT_BITS = 10


def join_null_safe(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality. Join keys appear once, taken from ``rows``."""
    key_aliases = {name: f"_other_{index}" for index, name in enumerate(on)}
    condition = expr(
        " AND ".join(f"`{name}` <=> {alias}" for name, alias in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], max_bytes: int | None = None
) -> DataFrame:
    """Left-join a lookup table with one row per key, using null-safe equality.

    ``max_bytes`` is an upper bound on the lookup's size; if omitted, the size is measured. A small lookup is
    broadcast to avoid shuffling ``rows``. For a large lookup, only the entries for hot keys are
    broadcast, and the remaining, unskewed rows use a shuffle join. In both cases ``rows`` is
    computed once.
    """
    if max_bytes is None:
        lookup = checkpoint(lookup)
        max_bytes = size_in_bytes(lookup)
    if max_bytes <= BROADCAST_BYTES:
        return join_null_safe(rows, broadcast(lookup), on, "left")

    rows = checkpoint(rows)
    hot_keys = (
        rows.groupBy(*on)
        .agg(count("*").alias("_n"))
        .orderBy(desc("_n"))
        .limit(HOT_KEYS)
    )
    hot_lookup = broadcast(
        checkpoint(join_null_safe(hot_keys.drop("_n"), lookup, on, "left"))
    )
    cold_rows = join_null_safe(rows, hot_lookup, on, "left_anti")
    return join_null_safe(rows, hot_lookup, on, "inner").unionByName(
        join_null_safe(cold_rows, lookup, on, "left")
    )


def _distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    keys = checkpoint(rows.select(key).distinct())
    return broadcast(keys) if size_in_bytes(keys) <= BROADCAST_BYTES else keys


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``other``. A small set of distinct keys is broadcast to avoid a shuffle."""
    return rows.join(_distinct_keys(other, key), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` has no match in ``other``, using the same strategy as ``semi_join``."""
    return rows.join(_distinct_keys(other, key), key, "left_anti")


def join_skewed(
    rows: DataFrame, aggregated: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key so that adaptive query execution (AQE) can split skewed partitions.

    AQE only does this when both join inputs are plain shuffles, so the aggregate is checkpointed first.
    """
    return rows.join(checkpoint(aggregated), list(on), how)


def salt(column: str) -> Column:
    """Return a deterministic salt that distributes a hot key's rows across tasks.

    A bitmask is non-nullable, unlike a modulo, so joins do not push a null check on the salt down to the scans.
    """
    return expr(f"xxhash64(`{column}`) & {2**SALT_BITS - 1}")


def fan_out(
    rows: DataFrame,
    details: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join to ``details``, which has a bounded number of rows per key.

    A fan-out join can have a small input and a huge output, which AQE does not detect as skew. ``rows`` is
    therefore salted by its ``spread_by`` column, and each key's details are replicated only for the salts in use.
    """
    salted = rows.withColumn("_salt", salt(spread_by))
    salts_by_key = salted.groupBy(*on).agg(collect_set("_salt").alias("_salt"))
    replicated = details.join(salts_by_key, list(on)).withColumn(
        "_salt", explode("_salt")
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def join_as_of(
    days: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    day: str,
    series_day: str,
    forward: bool,
) -> DataFrame:
    """As-of join ``days`` to a daily ``series`` by ``keys``, dropping unmatched rows.

    Matches the first row on or after the day if ``forward``, otherwise the last on or before it. Both
    tables are unioned and sorted per key, which avoids a range join. Pass distinct days rather than raw
    events, so that the date range bounds the size of each window partition.
    """
    value_cols = [name for name in series.columns if name not in keys]
    entries = series.select(
        *keys, col(series_day).alias(day), struct(*value_cols).alias("_entry")
    )
    timeline = days.dropna(subset=[*keys, day]).unionByName(
        entries, allowMissingColumns=True
    )
    is_left_row = isnull("_entry")
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(
            desc(day) if forward else asc(day), desc_nulls_last(f"_entry.{series_day}")
        )
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = timeline.withColumn(
        "_match", last("_entry", ignorenulls=True).over(fill_window)
    )
    return matched.filter(is_left_row & isnotnull("_match")).select(
        *days.columns, "_match.*"
    )
