"""Probability calibration curves and Platt scaling.

A model trained with class weights ranks well but overpredicts the minority class, which inflates any sum of its scores.
Rows have a 0/1 ``label`` and a ``score`` between 0 and 1, as in ``operators.evaluation``.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from ledgerloom.functions.numeric import log_odds, sigmoid
from ledgerloom.operators.evaluation import class_counts
from ledgerloom.sources.workspace import checkpoint


def compute_calibration_curve(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Return the mean score and observed positive rate for each ``model`` and non-empty score bin.

    Each row also has its model's ``calibration_error`` (expected calibration error) and ``brier_score`` (mean squared
    error). The ``bins`` have equal width and include their lower bound; the last bin also includes 1.
    """
    bin_stats = predictions.groupBy(
        "model", expr(f"least(int(score * {bins}), {bins - 1}) AS bin")
    ).agg(
        expr("count(*) AS n"),
        expr("avg(score) AS mean_score"),
        expr("avg(label) AS positive_rate"),
        expr("avg(pow(score - label, 2)) AS squared_error"),
    )

    def weighted_mean(bin_mean: Column) -> Column:
        model_window = Window.partitionBy("model")
        return F.sum(bin_mean * col("n")).over(model_window) / F.sum("n").over(
            model_window
        )

    return bin_stats.select(
        *bin_stats.drop("squared_error").columns,
        weighted_mean(expr("abs(mean_score - positive_rate)")).alias(
            "calibration_error"
        ),
        weighted_mean(col("squared_error")).alias("brier_score"),
    )


@dataclass(frozen=True)
class Calibration:
    """Linear calibration in log-odds space (Platt, 1999). A positive slope preserves the ranking."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, predictions: DataFrame) -> "Calibration":
        """Fit on held-out predictions. Return the identity calibration if there are no valid, labelled scores.

        Labels are Laplace-smoothed, so the coefficients are finite even if the classes are perfectly separated
        or one class is missing. Rows are aggregated by distinct score before fitting.
        """
        valid_rows = predictions.filter("label IN (0, 1) AND score BETWEEN 0 AND 1")
        counts = checkpoint(valid_rows.groupBy("score").agg(*class_counts()))
        n_positives, n_negatives = counts.agg(
            F.sum("positives"), F.sum("negatives")
        ).first()
        if n_positives is None:
            return cls()
        smoothing = f"(negatives / {n_negatives + 2} - positives / {n_positives + 2})"
        smoothed = counts.select(
            array_to_vector(array(log_odds("score"))).alias("features"),
            expr(
                f"stack(2, 1, positives + {smoothing}, 0, negatives - {smoothing}) AS (label, weight)"
            ),
        )
        model = LogisticRegression(weightCol="weight", tol=1e-9).fit(smoothed)
        return cls(float(model.coefficients[0]), model.intercept)

    def applied(self, score_col: str) -> Column:
        """Return the calibrated probability for ``score_col``, preserving nulls."""
        return sigmoid(log_odds(score_col) * self.slope + self.intercept)
