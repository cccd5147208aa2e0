"""Build a distributed suffix array over integer sequences by prefix doubling, using only DataFrame functions.

If suffixes are ranked by their first ``h`` symbols, the ranks at ``i`` and ``i + h`` together order them by their
first ``2h`` (Manber and Myers, 1993). A global sort is expensive, so each prefix is doubled several times into a
short array of ranks before the next sort reduces it to a single rank.

A symbol that occurs only once cannot be part of a duplicate. It acts as a terminator: suffixes end before it, and its
own suffix is excluded. Prefixes are deduplicated before each sort, so a frequent prefix is sorted as a single row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
    when,
)

from ledgerloom.llm.expressions import common_prefix_length
from ledgerloom.operators.joins import join_skewed
from ledgerloom.operators.ordered import RangePartitionedOrder
from ledgerloom.sources.workspace import checkpoint


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array and its longest common prefix (LCP) lengths.

    ``ranks`` holds each suffix's ``doc``, ``at`` and ``rank``. Equal suffixes share a rank, and ranks are not
    consecutive. ``entries`` has one row per ``rank`` with the suffix's ``length``, its ``first`` occurrence
    ``(doc, at)`` and its ``lcp`` with the previous entry.
    """

    ranks: DataFrame
    entries: DataFrame

    def later_copies(self, min_length: int) -> DataFrame:
        """Return ``(doc, start, stop)`` ranges covering exactly the later duplicates of ``min_length`` or more symbols.

        An LCP interval is a run of consecutive entries whose ``lcp`` is at least ``min_length``. Its suffixes are all
        the occurrences of one substring, whose length is the minimum ``lcp``. All but the earliest are duplicates.
        """
        is_interval_start = col("lcp") < min_length
        entries = self.entries.filter(col("length") >= min_length).select(
            "rank",
            "first",
            is_interval_start.cast("int").alias("opens"),
            when(is_interval_start, col("length"))
            .otherwise(col("lcp"))
            .alias("shared"),
        )
        numbered = RangePartitionedOrder(entries, [], ["rank"]).running_totals("opens")
        entries = checkpoint(numbered.withColumnRenamed("opens_so_far", "interval"))
        intervals = entries.groupBy("interval").agg(
            F.min("first").alias("first"), F.min("shared").alias("shared")
        )
        rank_intervals = join_skewed(
            entries.select("rank", "interval"), intervals, ["interval"]
        )
        duplicates = self.ranks.join(rank_intervals, "rank").filter(
            struct("doc", "at") != col("first")
        )
        return duplicates.select(
            "doc", col("at").alias("start"), (col("at") + col("shared")).alias("stop")
        )


def _initial_suffixes(sequences: DataFrame) -> DataFrame:
    """Return each position of a repeated symbol with its suffix's ``stop``, using the symbol as the initial rank."""
    positions = sequences.select("doc", posexplode("symbols").alias("at", "rank"))
    repeated_symbols = (
        positions.groupBy("rank").count().filter("count > 1").select("rank")
    )
    island_id = col("at") - row_number().over(Window.partitionBy("doc").orderBy("at"))
    suffixes = join_skewed(positions, repeated_symbols, ["rank"]).withColumn(
        "stretch", island_id
    )
    stop = F.max("at").over(Window.partitionBy("doc", "stretch")) + 1
    return suffixes.select("doc", "at", "rank", stop.alias("stop"))


def _with_prefixes(suffixes: DataFrame, stride: int, width: int) -> DataFrame:
    """Replace each rank, which covers ``stride`` symbols, with ``prefix``: the next ``width`` ranks at that stride."""
    window = (
        Window.partitionBy("doc", "stop", col("at") % stride)
        .orderBy("at")
        .rowsBetween(0, width - 1)
    )
    return suffixes.select(
        "doc", "at", "stop", collect_list("rank").over(window).alias("prefix")
    )


def _rank_prefixes(prefixes: DataFrame) -> DataFrame:
    """Rank the distinct prefixes in sort order. The ranks are non-deterministic until the result is checkpointed."""
    distinct = prefixes.groupBy("prefix").agg(
        F.min(struct("doc", "at")).alias("first"),
        F.max(col("stop") - col("at")).alias("length"),
    )
    return distinct.orderBy("prefix").withColumn("rank", monotonically_increasing_id())


def _with_lcp(entries: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Add ``lcp`` by comparing adjacent entries from the coarsest level to the finest, resuming after each match."""
    coarsest, *finer = sorted(levels, reverse=True)
    ordered = RangePartitionedOrder(
        entries.withColumn("entry", struct("first", "prefix")), [], ["rank"]
    )
    lcp = common_prefix_length(col("prefix"), col("previous.prefix")) * coarsest
    pairs = ordered.previous("entry", "previous").select(
        "rank",
        "length",
        "first",
        col("previous.first").alias("other"),
        lcp.alias("lcp"),
    )
    for stride in finer:
        for side in ("first", "other"):
            join_keys = {"doc": col(side).doc, "at": col(side).at + col("lcp")}
            prefixes = levels[stride].select(
                "doc", "at", col("prefix").alias(f"{side}_prefix")
            )
            pairs = pairs.withColumns(join_keys).join(prefixes, ["doc", "at"], "left")
        lcp = (
            col("lcp")
            + common_prefix_length(col("first_prefix"), col("other_prefix")) * stride
        )
        pairs = pairs.select("rank", "length", "first", "other", lcp.alias("lcp"))
    return pairs.drop("other")


def build_suffix_array(
    sequences: DataFrame, doublings_per_sort: int = 4
) -> SuffixArray:
    """Build a fully sorted suffix array from rows with a unique, sortable ``doc`` and a ``symbols`` array."""
    suffixes = checkpoint(_initial_suffixes(checkpoint(sequences)))
    max_length = suffixes.agg(F.max(col("stop") - col("at"))).first()[0] or 0
    width = 2**doublings_per_sort
    stride = 1
    levels = {}
    while stride < max_length or not levels:
        prefixes = levels[stride] = checkpoint(_with_prefixes(suffixes, stride, width))
        entries = checkpoint(_rank_prefixes(prefixes))
        suffixes = prefixes.join(entries.select("prefix", "rank"), "prefix")
        stride *= width
    return SuffixArray(
        suffixes.select("doc", "at", "rank"), checkpoint(_with_lcp(entries, levels))
    )
