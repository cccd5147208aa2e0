"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from ledgerloom.operators.joins import join_skewed
from ledgerloom.sources.workspace import checkpoint


def _smallest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_skewed(edges, _smallest_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_skewed(edges, _smallest_neighbours(edges, "high"), ["high"])
    return joined.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("count(*) > 1 AND any(is_high) AS inner"))
        .filter("inner")
        .isEmpty()
    )


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest reachable id. Root nodes are omitted."""
    edges = pairs.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = checkpoint(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_large_star(_small_star(edges)).distinct())
    return edges.toDF("node", "component")
