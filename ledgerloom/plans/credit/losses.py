"""Compute risk grades and expected portfolio losses from calibrated probabilities of default."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from ledgerloom.plans.credit.features import with_features
from ledgerloom.plans.credit.models import DefaultModel

# Inclusive upper bound on the probability of default for each risk grade.
GRADES = {"A": 0.05, "B": 0.1, "C": 0.2, "D": 0.35, "E": 0.5, "F": 1.0}


def assign_risk_grade(probability_col: str) -> Column:
    return coalesce(
        *(
            when(col(probability_col) <= upper_bound, grade)
            for grade, upper_bound in GRADES.items()
        )
    )


def compute_expected_losses(
    model: DefaultModel, accounts_df: DataFrame, loss_given_default: float
) -> DataFrame:
    """Compute ``probability``, ``grade``, ``exposure`` and ``expected_loss`` per cleaned account, without a shuffle.

    Exposure is the latest bill amount, or 0 if that is null or a credit balance.
    """
    if model.calibration is None:
        raise ValueError(
            "the scores of a model trained with class weights overstate losses; calibrate it first"
        )
    exposure = expr("greatest(bill_sep, 0D)")
    return model.score(with_features(accounts_df)).select(
        *["id", "label", "probability"],
        assign_risk_grade("probability").alias("grade"),
        exposure.alias("exposure"),
        (col("probability") * exposure * loss_given_default).alias("expected_loss"),
    )


def aggregate_losses_by_grade(losses_df: DataFrame) -> DataFrame:
    """Return totals for each non-empty grade, with the observed default rate of its labelled accounts."""
    return losses_df.groupBy("grade").agg(
        expr("count(*) AS n_accounts"),
        expr("avg(probability) AS mean_probability"),
        expr("avg(label) FILTER (WHERE label IN (0, 1)) AS default_rate"),
        expr("sum(exposure) AS exposure"),
        expr("sum(expected_loss) AS expected_loss"),
    )
