"""DeLong's test for the difference between two models' ROC AUCs (DeLong, DeLong and Clarke-Pearson, 1988).

A row's *placement value* is the fraction of the opposite class it is correctly ranked against, with ties counting half.
The AUC is the mean placement value of either class, and its variance is derived from the per-class variances. Placement
values come from cumulative counts over the distinct scores, which avoids a cross join between the classes.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, lit, sqrt

from ledgerloom.operators.evaluation import (
    compute_cumulative_class_counts,
    compute_ranking_metrics,
)
from ledgerloom.operators.joins import join_lookup
from ledgerloom.sources.workspace import checkpoint


def _compute_placement_values(paired_df: DataFrame, score_column: str) -> DataFrame:
    """Compute the placement value for each label at each distinct value of ``score_column``."""
    negatives_below = (
        "1 - try_divide(negatives_so_far - negatives / 2, negatives_overall)"
    )
    positives_above = "try_divide(positives_so_far - positives / 2, positives_overall)"
    placement_by_label = f"stack(2, 1, {negatives_below}, 0, {positives_above}) AS (label, {score_column}_placement)"
    cumulative_df = compute_cumulative_class_counts(
        paired_df.selectExpr("model", "label", f"{score_column} AS score")
    )
    return cumulative_df.selectExpr(
        "model", f"score AS {score_column}", placement_by_label
    )


def _standard_error(placement: str) -> Column:
    def variance_term(label: int) -> Column:
        return expr(
            f"try_divide(var_samp(if(label = {label}, {placement}, NULL)), count_if(label = {label}))"
        )

    return sqrt(variance_term(0) + variance_term(1))


def select_best_model(scored_df: DataFrame) -> str | None:
    """Return the model with the highest ROC AUC on its own rows, breaking ties by name; ``None`` for empty input."""
    best = (
        compute_ranking_metrics(scored_df)
        .orderBy(desc_nulls_last("roc_auc"), "model")
        .first()
    )
    return best and best.model


def compare_auc_to_champion(
    scored_df: DataFrame, champion: str | None = None, confidence: float = 0.95
) -> DataFrame:
    """Compare each model's ROC AUC with the champion's on shared ids, with a confidence interval for the difference.

    ``scored_df`` has one ``label`` and ``score`` per ``model`` and ``id``. The champion defaults to the result of
    ``select_best_model`` and gets its own row. Model errors are correlated, so the paired interval is narrower than the
    individual standard errors suggest. It is not corrected for multiple comparisons or for selecting the best model.

    Models that share no ids with the champion are omitted. AUCs are null unless both classes are present. Standard
    errors, intervals and ``significant`` are null unless each class has at least two rows.
    """
    margin_of_error = NormalDist().inv_cdf((1 + confidence) / 2) * col(
        "difference_error"
    )
    scored_df = checkpoint(scored_df.select("model", "id", "label", "score"))
    champion_name = lit(champion or select_best_model(scored_df)).cast("string")
    champion_scores = scored_df.filter(col("model") == champion_name).selectExpr(
        "id", "score AS rival"
    )
    paired_df = checkpoint(
        scored_df.join(champion_scores, "id").selectExpr(
            "model", "label", "score AS own", "rival"
        )
    )

    placements = paired_df
    for score_column in ("own", "rival"):
        placements = join_lookup(
            placements,
            _compute_placement_values(paired_df, score_column),
            ["model", "label", score_column],
        )
    auc_df = placements.groupBy("model").agg(
        champion_name.alias("champion"),
        expr("count(*) AS n"),
        expr("count_if(label = 1) AS n_positive"),
        expr("avg(own_placement) FILTER (WHERE label = 1) AS roc_auc"),
        _standard_error("own_placement").alias("auc_error"),
        expr("avg(rival_placement) FILTER (WHERE label = 1) AS champion_auc"),
        expr(
            "avg(own_placement - rival_placement) FILTER (WHERE label = 1) AS difference"
        ),
        _standard_error("own_placement - rival_placement").alias("difference_error"),
    )
    difference = col("difference")
    return auc_df.withColumns(
        {
            "difference_low": difference - margin_of_error,
            "difference_high": difference + margin_of_error,
            "significant": F.abs(difference) > margin_of_error,
        }
    )
