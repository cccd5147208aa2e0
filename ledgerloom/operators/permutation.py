"""Model-agnostic permutation importance: the drop in ROC AUC when a feature is permuted (Breiman, 2001).

Rows are ordered by a hash and their inputs are shifted cyclically by one row. This permutes the whole dataset without
collecting it in a single task, and is deterministic across task retries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.operators.evaluation import compute_ranking_metrics
from ledgerloom.operators.ordered import RangePartitionedOrder
from ledgerloom.sources.tables import spread
from ledgerloom.sources.workspace import checkpoint

UNPERMUTED = -1


def with_permuted_inputs(df: DataFrame, n_repeats: int, seed: int) -> DataFrame:
    """Repeat each row once per ``shuffle``, adding another row's ``inputs`` as ``borrowed``. ``id`` must be unique."""
    repeated_df = df.withColumn("shuffle", explode(sequence(lit(1), lit(n_repeats))))
    repeated_df = repeated_df.withColumn("draw", xxhash64(lit(seed), "shuffle", "id"))
    # Small enough to broadcast: one row per permutation.
    last_inputs = broadcast(
        repeated_df.groupBy("shuffle").agg(
            max_by("inputs", struct("draw", "id")).alias("last_inputs")
        )
    )
    lagged_df = (
        RangePartitionedOrder(repeated_df, ["shuffle"], ["draw", "id"])
        .previous("inputs", "before")
        .join(last_inputs, "shuffle")
    )
    return lagged_df.select(
        *df.columns, "shuffle", coalesce("before", "last_inputs").alias("borrowed")
    )


def permutation_importance(
    df: DataFrame,
    features: Sequence[str],
    score_fn: Callable[[DataFrame, Column], DataFrame],
    n_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Rank ``features`` by ``auc_loss``, the mean AUC drop over repeats; ``auc_loss_spread`` is its standard deviation.

    ``df`` has a unique ``id``, a 0/1 ``label`` and an ``inputs`` array, and is scanned several times. ``score_fn`` adds
    a ``probability`` given a column of input arrays. Correlated features substitute for each other, so each may show a
    small drop even if they matter jointly. AUCs are null unless both classes are present. Empty input returns no rows.
    """
    if n_repeats < 1:
        raise ValueError("there must be at least one shuffle")
    permuted_df = spread(
        checkpoint(
            with_permuted_inputs(df.select("id", "label", "inputs"), n_repeats, seed)
        )
    )
    variants = permuted_df.withColumn(
        "swapped", explode(sequence(lit(UNPERMUTED), lit(len(features) - 1)))
    )
    permuted_index = col("swapped")
    permuted_inputs = col("borrowed")
    inputs = transform(
        "inputs",
        lambda x, index: when(
            index == permuted_index, permuted_inputs[index]
        ).otherwise(x),
    )
    scored_df = score_fn(variants, inputs).selectExpr(
        "struct(shuffle, swapped) AS model", "label", "probability AS score"
    )

    # From here on there is one row per permutation and feature.
    auc_df = compute_ranking_metrics(scored_df).selectExpr(
        "model.*", "n", "roc_auc AS shuffled_auc"
    )
    baseline_auc = F.max(when(permuted_index == UNPERMUTED, col("shuffled_auc"))).over(
        Window.partitionBy("shuffle")
    )
    importances = (
        auc_df.withColumn("roc_auc", baseline_auc)
        .filter(permuted_index != UNPERMUTED)
        .groupBy(get(lit(list(features)), permuted_index).alias("feature"))
        .agg(
            expr("max(n) AS n"),
            expr("max(roc_auc) AS roc_auc"),
            expr("avg(roc_auc - shuffled_auc) AS auc_loss"),
            expr("stddev_samp(roc_auc - shuffled_auc) AS auc_loss_spread"),
        )
    )
    return importances.select(
        row_number().over(Window.orderBy(desc("auc_loss"), "feature")).alias("place"),
        "*",
    )
