"""Align the daily series of a group, such as a market, to the union of their calendars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr, struct

from ledgerloom.operators.joins import salt
from ledgerloom.sources.tables import task_count
from ledgerloom.sources.workspace import checkpoint


def align_histories(
    series: DataFrame,
    members: DataFrame,
    group: str,
    key: str,
    date: str,
    value_columns: Sequence[str],
    partition_by_key: bool = False,
) -> DataFrame:
    """Return one row per member that has a series, with a ``history`` covering its group's full calendar.

    ``series`` has one row per key and date; ``members`` maps each key to one group. ``history`` is an unordered
    array of ``(date, *value_columns)``, with null values on the member's missing dates. ``n_members`` is the group
    size, and ``last_listing`` is the latest start date of any series in the group.

    Array sizes are bounded by the number of days, regardless of the number of series. Each series is shuffled as one
    row, and the calendar join is salted to spread large groups across tasks. Set ``partition_by_key`` if per-series
    processing follows: shuffling the arrays now is cheaper than shuffling the exploded rows later.
    """
    histories = series.groupBy(key).agg(
        collect_list(struct(date, *value_columns)).alias("history")
    )
    salted_df = checkpoint(histories.join(members.select(key, group), key)).withColumn(
        "_salt", salt(key)
    )
    dates_sql = f"history.`{date}`"
    calendars = (
        salted_df.selectExpr(
            f"`{group}`",
            "_salt",
            f"array_min({dates_sql}) AS first_day",
            f"{dates_sql} AS days",
        )
        .selectExpr("*", "posexplode(days) AS (position, day)")
        .groupBy(group)
        .agg(
            expr("collect_set(day) AS calendar"),
            expr("count_if(position = 0) AS n_members"),
            expr("max(first_day) AS last_listing"),
            expr("collect_set(if(position = 0, _salt, NULL)) AS _salt"),
        )
        .withColumn("_salt", explode("_salt"))
    )
    null_fields = ", ".join(f"NULL AS `{column}`" for column in value_columns)
    padding_sql = f"transform(array_except(calendar, {dates_sql}), day -> struct(day AS `{date}`, {null_fields}))"
    aligned_df = salted_df.join(calendars, [group, "_salt"]).selectExpr(
        f"`{group}`",
        f"`{key}`",
        "n_members",
        "last_listing",
        f"concat(history, {padding_sql}) AS history",
    )
    return (
        aligned_df.repartition(task_count(salted_df), key)
        if partition_by_key
        else aligned_df
    )
