"""Frequent itemset mining."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, product

from ledgerloom.operators.joins import join_lookup
from ledgerloom.sources.tables import task_count
from ledgerloom.sources.workspace import checkpoint, size_in_bytes


def find_frequent_itemsets(
    baskets: DataFrame, min_support: Fraction, min_baskets: int
) -> DataFrame:
    """Return the itemsets that meet ``min_support`` and ``min_baskets``, with ``n_baskets``, ``support`` and ``lift``.

    ``baskets`` must have an ``items`` array without duplicates. Single items are counted directly. Parallel FP-growth
    (Li et al., 2008) mines all larger itemsets in one shuffle without enumerating each basket's subsets, so basket
    size needs no cap. Lift is an itemset's support divided by the product of its items' supports.
    """
    baskets = checkpoint(baskets.select("items"))
    n_baskets, n_multi_item = baskets.selectExpr(
        "greatest(count(1), 1)", "count_if(size(items) > 1)"
    ).first()
    min_count = max(min_baskets, ceil(min_support * n_baskets))

    counts = (
        baskets.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("n_baskets"))
    )
    frequent_items = checkpoint(counts.filter(col("n_baskets") >= min_count))
    itemsets = frequent_items.selectExpr("array(item) AS items", "n_baskets")
    if n_multi_item >= min_count:
        # FPGrowth rounds minSupport * basket count up; subtracting 0.5 makes the result exactly min_count.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / n_multi_item,
            numPartitions=task_count(baskets),
        )
        mined_itemsets = fp_growth.fit(baskets.filter("size(items) > 1")).freqItemsets
        itemsets = itemsets.union(mined_itemsets.filter("size(items) > 1"))

    exploded = itemsets.selectExpr(
        "sort_array(items) AS items", "n_baskets", "explode(items) AS item"
    )
    item_supports = frequent_items.selectExpr(
        "item", f"n_baskets / {n_baskets} AS own_support"
    )
    return (
        join_lookup(exploded, item_supports, ["item"], size_in_bytes(frequent_items))
        .groupBy("items", "n_baskets")
        .agg(product("own_support").alias("by_chance"))
        .selectExpr(
            "items",
            "n_baskets",
            f"n_baskets / {n_baskets} AS support",
            "support / by_chance AS lift",
        )
    )
