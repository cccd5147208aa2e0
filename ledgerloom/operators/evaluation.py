"""Exact binary classification metrics, from rows of ``model``, a 0/1 ``label`` and a ``score`` between 0 and 1.

Rows are aggregated by distinct score before a range-partitioned sort, so neither a
model nor a frequent score has to fit in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
)

from ledgerloom.functions.numeric import ratio_or_zero
from ledgerloom.operators.ordered import RangePartitionedOrder, top_per_group

POINTS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class CostModel:
    """Costs of a missed default and of an intervention on a flagged account."""

    loan: float = 50_000
    loss_given_default: float = 0.45
    intervention: float = 200

    @property
    def missed_default(self) -> float:
        return float(self.loan * self.loss_given_default)


def class_counts() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    ]


def compute_cumulative_class_counts(predictions: DataFrame) -> DataFrame:
    """Return ``class_counts`` per model and distinct score, with running totals in descending score order."""
    counts = predictions.groupBy("model", "score").agg(*class_counts())
    return RangePartitionedOrder(counts, ["model"], [desc("score")]).running_totals(
        "positives", "negatives"
    )


def compute_roc_pr_curves(predictions: DataFrame) -> DataFrame:
    """Return each model's ROC and precision-recall curves, with one point per distinct score."""
    return compute_cumulative_class_counts(predictions).selectExpr(
        "model",
        "score AS threshold",
        "positives_so_far AS tp",
        "negatives_so_far AS fp",
        "try_divide(tp, positives_overall) AS tpr",
        "try_divide(fp, negatives_overall) AS fpr",
        "tp / (tp + fp) AS precision",
        "positives_overall / (positives_overall + negatives_overall) AS prevalence",
    )


def compute_ranking_metrics(predictions: DataFrame) -> DataFrame:
    """Compute each model's ROC AUC (ties count as half), average precision and Gini coefficient.

    Unlike MLlib's evaluator, this neither bins the scores nor interpolates the precision-recall curve.
    """
    concordant_pairs = "sum(negatives * (positives_so_far - positives / 2))"
    precision_sum = (
        "sum(positives * (positives_so_far / (positives_so_far + negatives_so_far)))"
    )
    metrics = (
        compute_cumulative_class_counts(predictions)
        .groupBy("model")
        .agg(
            expr("sum(positives + negatives) AS n"),
            expr("sum(positives) AS n_positive"),
            expr(
                f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc"
            ),
            expr(f"try_divide({precision_sum}, sum(positives)) AS pr_auc"),
        )
    )
    return metrics.selectExpr("*", "2 * roc_auc - 1 AS gini")


def estimate_auc(
    predictions: DataFrame, n_quantiles: int = 1000, accuracy: int = 10_000
) -> DataFrame:
    """Approximate each model's ROC AUC in a single pass, without sorting the input.

    A sketch reduces each class to ``n_quantiles`` evenly spaced quantiles, with a CDF error of
    at most ``1 / (2 * n_quantiles) + 1 / accuracy``. The AUC error is therefore
    at most twice that, 0.0012 by default, regardless of the score distribution or ties.
    """
    percentiles = ", ".join(
        f"{(index + 0.5) / n_quantiles}D" for index in range(n_quantiles)
    )
    sketches = predictions.groupBy("model", "label").agg(
        count("*").alias("n"),
        expr(f"percentile_approx(score, array({percentiles}), {accuracy}) AS scores"),
    )
    quantiles = sketches.repartition("model").select(
        "model", "label", "n", explode("scores").alias("score")
    )
    counts = quantiles.groupBy("model", "score").agg(
        expr("sum(n * label) AS positives"), expr("sum(n * (1 - label)) AS negatives")
    )
    positives_above = (
        F.sum("positives").over(Window.partitionBy("model").orderBy(desc("score")))
        - col("positives") / 2
    )
    estimates = (
        counts.withColumn("ahead", positives_above)
        .groupBy("model")
        .agg(
            expr(f"sum(positives + negatives) div {n_quantiles} AS n"),
            expr(f"sum(positives) div {n_quantiles} AS n_positive"),
            expr(
                "try_divide(sum(negatives * ahead), double(sum(positives)) * sum(negatives)) AS approx_auc"
            ),
        )
    )
    return estimates.selectExpr("*", "2 * approx_auc - 1 AS approx_gini")


def confusion_matrix(predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Count each model's ``tp``, ``fp``, ``fn`` and ``tn``, predicting positive at or above ``threshold``."""
    return (
        predictions.withColumn("flagged", col("score") >= threshold)
        .groupBy("model")
        .agg(
            expr("count_if(flagged AND label = 1) AS tp"),
            expr("count_if(flagged AND label = 0) AS fp"),
            expr("count_if(NOT flagged AND label = 1) AS fn"),
            expr("count_if(NOT flagged AND label = 0) AS tn"),
        )
    )


def classification_report(
    predictions: DataFrame, pos_name: str, neg_name: str, threshold: float = 0.5
) -> DataFrame:
    """Return per-class precision, recall and F1, their macro and weighted averages, and the confusion matrix.

    Every report line is a weighted average of the per-class metrics; ``share`` is the positive class's weight.
    """
    line_specs = {
        pos_name: ("1D", "tp + fn"),
        neg_name: ("0D", "tn + fp"),
        "macro avg": ("0.5D", "n"),
        "weighted avg": ("(tp + fn) / n", "n"),
    }
    line_structs = [
        struct(
            lit(line).alias("line"),
            expr(f"{weight} AS share"),
            expr(f"{support} AS support"),
        )
        for line, (weight, support) in line_specs.items()
    ]
    metric_operands = {
        "precision": ("tp, tp + fp", "tn, tn + fn"),
        "recall": ("tp, tp + fn", "tn, tn + fp"),
        "f1": ("2 * tp, 2 * tp + fp + fn", "2 * tn, 2 * tn + fp + fn"),
    }
    metric_exprs = [
        f"share * coalesce(try_divide({pos_args}), 0) + (1 - share) * coalesce(try_divide({neg_args}), 0) AS {name}"
        for name, (pos_args, neg_args) in metric_operands.items()
    ]
    counts = confusion_matrix(predictions, threshold).selectExpr(
        "*", "tp + fp + fn + tn AS n"
    )
    return counts.select("*", inline(array(*line_structs))).selectExpr(
        "model",
        "line",
        *metric_exprs,
        "support",
        "tp",
        "fp",
        "fn",
        "tn",
        "(tp + tn) / n AS accuracy",
    )


def cost_sweep(
    predictions: DataFrame, costs: CostModel, min_pct: int = 10, max_pct: int = 90
) -> DataFrame:
    """Compute each model's cost at every whole-percent threshold, and its savings relative to flagging no accounts.

    A single pass buckets the rows by the highest threshold they meet. The sweep then runs over the bucket counts,
    about a hundred per model.
    """
    nearest_pct = "rint(score * 100)"
    bucket = expr(f"int({nearest_pct}) - int(score < {nearest_pct} / 100) AS reached")
    counts = (
        predictions.groupBy("model", bucket).agg(*class_counts()).repartition("model")
    )
    confusion_counts = (
        counts.withColumn(
            "threshold_pct", explode(sequence(lit(min_pct), lit(max_pct)))
        )
        .groupBy("model", "threshold_pct")
        .agg(
            expr("sum(if(reached >= threshold_pct, positives, 0)) AS tp"),
            expr("sum(if(reached >= threshold_pct, negatives, 0)) AS fp"),
            expr("sum(if(reached < threshold_pct, positives, 0)) AS fn"),
            expr("sum(if(reached < threshold_pct, negatives, 0)) AS tn"),
        )
    )
    return confusion_counts.withColumns(
        _precision_recall_columns() | _cost_columns(costs)
    )


def _precision_recall_columns() -> dict[str, Column]:
    return {
        "precision": ratio_or_zero("tp", expr("tp + fp")),
        "recall": ratio_or_zero("tp", expr("tp + fn")),
    }


def _cost_columns(costs: CostModel) -> dict[str, Column]:
    intervention_cost = expr("tp + fp") * costs.intervention
    return {
        "total_cost": col("fn") * costs.missed_default + intervention_cost,
        "net_savings": col("tp") * costs.missed_default - intervention_cost,
    }


def find_best_thresholds(
    predictions: DataFrame, costs: CostModel, book_size: int
) -> DataFrame:
    """Return each model's most profitable threshold (lowest on ties), with savings scaled to ``book_size`` rows."""
    best = top_per_group(
        cost_sweep(predictions, costs),
        ["model"],
        [desc("net_savings"), "threshold_pct"],
        1,
        "place",
    )
    return best.selectExpr(
        "model",
        "threshold_pct / 100 AS threshold",
        "tp",
        "fp",
        "fn",
        "precision",
        "recall",
        "net_savings",
        f"net_savings * {book_size} / (tp + fp + fn + tn) AS book_savings",
    )


def _curve_points(predictions: DataFrame) -> DataFrame:
    """Return the confusion counts at each row's score, numbered by ``point`` in descending score order.

    Tied scores are expanded in blocks to avoid skew.
    """
    counts = compute_cumulative_class_counts(predictions).selectExpr(
        "model",
        "score AS threshold",
        "positives_so_far AS tp",
        "negatives_so_far AS fp",
        "positives_overall - tp AS fn",
        "negatives_overall - fp AS tn",
        "positives + negatives AS n_tied",
    )
    blocks = counts.selectExpr(
        "*",
        f"explode(sequence(tp + fp - n_tied + 1, tp + fp, {POINTS_PER_BLOCK}L)) AS start",
    )
    points = f"explode(sequence(start, least(start + {POINTS_PER_BLOCK - 1}, tp + fp))) AS point"
    return (
        blocks.repartition("model", "start")
        .selectExpr("*", points)
        .drop("n_tied", "start")
    )


def build_diagnostics(
    predictions: DataFrame, costs: CostModel, pos_name: str, neg_name: str
) -> DataFrame:
    """Union each model's curve points, cost sweep and classification report, with ``line`` as the row type.

    ``'curve'`` has one ``point`` per prediction and ``'cost'`` one per whole percent; both describe label 1. The other
    rows come from ``classification_report`` at threshold 0.5. Ratios with a zero denominator are 0.
    """
    curve = _curve_points(predictions).withColumn("line", lit("curve"))
    sweep = cost_sweep(predictions, costs).selectExpr(
        "model",
        "'cost' AS line",
        "bigint(threshold_pct) AS point",
        "point / 100 AS threshold",
        "tp",
        "fp",
        "fn",
        "tn",
    )
    pos_metrics = {
        "f1": ratio_or_zero(expr("2 * tp"), expr("2 * tp + fp + fn")),
        "support": expr("tp + fn"),
    }
    report = classification_report(predictions, pos_name, neg_name).selectExpr(
        "*", "50L AS point", "0.5D AS threshold"
    )
    combined = (
        curve.unionByName(sweep)
        .withColumns(_precision_recall_columns() | pos_metrics)
        .unionByName(report.drop("accuracy"))
    )
    return combined.selectExpr(
        *[
            "model",
            "line",
            "point",
            "threshold",
            "tp + fp + fn + tn AS n_test",
            "tp + fn AS n_positive",
        ],
        *["tp", "fp", "fn", "tn", "precision", "recall", "f1", "support"],
        *[
            "coalesce(try_divide(fp, fp + tn), 0) AS fpr",
            "(tp + tn) / n_test AS accuracy",
        ],
    ).withColumns(_cost_columns(costs))
