"""Evaluate the credit default models on every labelled account using k-fold cross-validation."""

from collections import Counter
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, desc_nulls_last, rank, stddev_samp, struct

from ledgerloom.operators.evaluation import compute_ranking_metrics
from ledgerloom.operators.splitting import with_folds
from ledgerloom.plans.credit.accounts import filter_labelled
from ledgerloom.plans.credit.models import (
    LARGE_BOOK,
    MODEL_TYPES,
    ModelSettings,
    TrainingSet,
)
from ledgerloom.plans.credit.selection import fit_concurrently
from ledgerloom.sources.workspace import checkpoint


def compute_out_of_fold_scores(
    accounts: DataFrame,
    model_types: Sequence[str],
    n_folds: int = 5,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return ``(model, fold, id, label, score)`` for each model type and each labelled account with features.

    Scaling and class weights are refitted with the model, excluding the held-out fold. The folds of a model type train
    concurrently, but only two at a time for a large portfolio, since each fit holds its own copy of the rows. Each
    class needs at least ``n_folds`` accounts so that every fold contains both.
    """
    if not model_types or not set(model_types) <= set(MODEL_TYPES):
        raise ValueError(f"choose one or more models from {list(MODEL_TYPES)}")
    folds_df = checkpoint(
        with_folds(
            checkpoint(filter_labelled(accounts)), "label", "id", n_folds, settings.seed
        )
    )
    fold_counts = [Counter() for _ in range(n_folds)]
    for fold, label, n_accounts in folds_df.groupBy("fold", "label").count().collect():
        fold_counts[fold][label] = n_accounts
    if any(len(label_counts) < 2 for label_counts in fold_counts):
        raise ValueError(
            f"{n_folds} folds need at least {n_folds} accounts of each outcome"
        )

    def fit_and_score(model_type: str, fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        model = TrainingSet(
            folds_df.filter(~is_held_out),
            sum(fold_counts, Counter()) - fold_counts[fold],
        ).fit(model_type, settings)
        scored = model.score(folds_df.filter(is_held_out))
        return checkpoint(
            scored.selectExpr(
                f"'{model_type}' AS model",
                "fold",
                "id",
                "label",
                "probability AS score",
            )
        )

    score_dfs = []
    max_concurrency = max(LARGE_BOOK // sum(fold_counts, Counter()).total(), 2)
    for model_type in dict.fromkeys(model_types):
        fit_tasks = [
            partial(fit_and_score, model_type, fold) for fold in range(n_folds)
        ]
        score_dfs += fit_concurrently(accounts.sparkSession, fit_tasks, max_concurrency)
    return reduce(DataFrame.union, score_dfs)


def compute_fold_metrics(scores: DataFrame) -> DataFrame:
    """Compute each model's exact AUCs and rank (``place``) per fold, and its ROC AUC mean and stddev across folds."""
    metrics = compute_ranking_metrics(
        scores.withColumn("model", struct("model", "fold"))
    )
    model_window = Window.partitionBy("model")
    rank_window = Window.partitionBy("fold").orderBy(desc_nulls_last("roc_auc"))
    return metrics.select(
        "model.*", "n", "n_positive", "roc_auc", "pr_auc"
    ).withColumns(
        {
            "place": rank().over(rank_window),
            "mean_roc_auc": avg("roc_auc").over(model_window),
            "roc_auc_spread": stddev_samp("roc_auc").over(model_window),
        }
    )
