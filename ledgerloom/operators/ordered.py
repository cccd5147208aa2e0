"""Running totals, ranks and lags over groups that are too large for one task.

A window function sends each group to a single task. Here the rows are instead range-partitioned into slices of about
equal size. The window runs within each slice, and only per-slice summaries are propagated across slice boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ledgerloom.operators.joins import join_lookup, join_null_safe
from ledgerloom.sources.workspace import checkpoint, size_in_bytes

SLICE = "_slice"


class RangePartitionedOrder:
    """Range-partitioned window operations over ``rows``, grouped by ``keys`` and sorted by ``order``.

    ``order`` must be unique within each group: aggregate equal values first, or add an id as a tiebreaker. This
    also prevents a frequent value from skewing a slice. The slices are checkpointed because their boundaries
    are sampled and must stay the same across both reads.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        self._keys = list(keys)
        self._slices = checkpoint(
            rows.repartitionByRange(*keys, *order).withColumn(
                SLICE, spark_partition_id()
            )
        )
        n_slices = max(self._slices.rdd.getNumPartitions(), 1)
        self._is_cut = n_slices > 1
        # A window would hash-partition the slice ids, putting several slices in one task and none in others.
        self._one_per_task = self._slices.repartitionById(n_slices, SLICE)
        self._within = Window.partitionBy(SLICE, *keys).orderBy(*order)
        self._across = Window.partitionBy(*keys).orderBy(SLICE)

    def size_in_bytes(self) -> int:
        return size_in_bytes(self._slices)

    def running_totals(self, *columns: str) -> DataFrame:
        """Add the inclusive running total ``c_so_far`` and group total ``c_overall`` for each non-null column ``c``."""
        running_window = self._within.rowsBetween(Window.unboundedPreceding, 0)
        full_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        local_results = self._one_per_task.withColumns(
            {f"{name}_so_far": F.sum(name).over(running_window) for name in columns}
            | {f"{name}_overall": F.sum(name).over(full_window) for name in columns}
        )
        if not self._is_cut:
            return local_results.drop(SLICE)

        preceding_slices = self._across.rowsBetween(Window.unboundedPreceding, -1)
        all_slices = self._across.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._carry(
            local_results,
            summaries=self._slices.groupBy(SLICE, *self._keys).agg(
                *(F.sum(name).alias(name) for name in columns)
            ),
            carries={
                f"_{name}_before": F.sum(name).over(preceding_slices)
                for name in columns
            }
            | {f"_{name}_all": F.sum(name).over(all_slices) for name in columns},
            results={
                f"{name}_so_far": expr(
                    f"`{name}_so_far` + coalesce(`_{name}_before`, 0)"
                )
                for name in columns
            }
            | {
                f"{name}_overall": coalesce(f"_{name}_all", f"{name}_overall")
                for name in columns
            },
        )

    def previous(self, column: str, output_col: str) -> DataFrame:
        """Add ``column`` lagged by one row as ``output_col``, which is null for each group's first row."""
        lagged = self._one_per_task.withColumn(
            "_previous", lag(struct(column)).over(self._within)
        )
        if self._is_cut:
            is_last = lead(lit(True)).over(self._within).isNull()
            lagged = self._carry(
                lagged,
                summaries=lagged.withColumn(
                    "_last", when(is_last, struct(column))
                ).filter("_last IS NOT NULL"),
                carries={"_carried": lag("_last").over(self._across)},
                results={"_previous": coalesce("_previous", "_carried")},
            )
        return lagged.withColumn(output_col, col("_previous")[column]).drop(
            SLICE, "_previous"
        )

    def _carry(
        self,
        local_results: DataFrame,
        summaries: DataFrame,
        carries: dict[str, Column],
        results: dict[str, Column],
    ) -> DataFrame:
        """Compute ``carries`` across slices from one summary per slice and group, then adjust the local results."""
        on = [SLICE, *self._keys]
        n_slices = count("*").over(Window.partitionBy(*self._keys))
        carry_values = summaries.withColumns(carries | {"_n_slices": n_slices})
        # Only a slice's first and last group can span multiple slices, so at most two rows per slice are broadcast.
        boundary_groups = broadcast(
            carry_values.filter("_n_slices > 1").select(*on, *carries)
        )
        return (
            join_null_safe(local_results, boundary_groups, on, "left")
            .withColumns(results)
            .drop(SLICE, *carries)
        )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must have no ties."""
    numbered = RangePartitionedOrder(
        rows.withColumn("_one", lit(1)), keys, order
    ).running_totals("_one")
    return numbered.select(*rows.columns, col("_one_so_far").alias(output_col))


def with_rank(
    rows: DataFrame,
    column: str,
    rank_col: str,
    direction: Callable[[str], Column] = desc_nulls_first,
) -> DataFrame:
    """Add a global rank by ``column``. As with SQL ``RANK``, ties share a rank and leave gaps.

    Only the distinct values are sorted. ``rows`` is read twice; checkpoint it first if it is expensive to compute.
    """
    value_counts = RangePartitionedOrder(
        rows.groupBy(column).agg(count("*").alias("_n")), [], [direction(column)]
    )
    ranks = value_counts.running_totals("_n").select(
        column, expr("_n_so_far - _n + 1").alias(rank_col)
    )
    return join_lookup(rows, ranks, [column], value_counts.size_in_bytes())


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's top ``k`` rows, numbered. Spark keeps ``k`` rows per group and task before the shuffle."""
    numbered = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.filter(col(rank_col) <= k)


def top_values_per_group(
    rows: DataFrame, keys: Sequence[str], column: str, k: int, rank_col: str
) -> DataFrame:
    """Return all rows matching one of their group's ``k`` largest distinct values, with that value's dense rank.

    Distinct values are ranked separately and joined back, so any number of rows may tie.
    """
    distinct_values = rows.select(*keys, column).dropna(subset=[column]).distinct()
    top_values = top_per_group(distinct_values, keys, [desc(column)], k, rank_col)
    return join_lookup(rows, top_values, [*keys, column]).dropna(subset=[rank_col])
