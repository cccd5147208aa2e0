"""Tests for probability calibration and expected losses, using synthetic scores and accounts."""

from math import log
from unittest.mock import Mock

import numpy as np
import pytest

from ledgerloom.operators.calibration import Calibration, compute_calibration_curve
from ledgerloom.plans.credit import jobs, models
from ledgerloom.plans.credit.losses import compute_expected_losses, assign_risk_grade
from ledgerloom.sources.store import StoredTable
from tests.building import column, make_df, write_source_table, collect_sorted_tuples
from tests.test_credit import make_synthetic_accounts

SCORED_SCHEMA = "label int, score double"


def test_calibration_curve_matches_manual_calculation(spark):
    scored = make_df(
        spark,
        f"model string, {SCORED_SCHEMA}",
        [("m", 0, 0.0), ("m", 1, 0.4), ("m", 1, 0.5), ("m", 1, 1.0)],
    )
    calibration_error = (0.3 + 0.25) / 2
    brier = (0.36 + 0.25) / 4
    expected = [
        ("m", 0, 2, 0.2, 0.5, calibration_error, brier),
        ("m", 1, 2, 0.75, 1.0, calibration_error, brier),
    ]
    assert collect_sorted_tuples(compute_calibration_curve(scored, bins=2)) == [
        pytest.approx(row) for row in expected
    ]


def test_perfectly_separated_scores_calibrate_to_smoothed_targets(spark):
    rows = [(0, 0.5)] * 8 + [(1, 0.75)] * 3 + [(None, 0.9), (1, None)]
    calibration = Calibration.fit(make_df(spark, SCORED_SCHEMA, rows))
    assert (calibration.intercept, calibration.slope) == pytest.approx(
        (log(1 / 9), log(36) / log(3)), abs=1e-4
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], [0, 0.3, 1]),
        ([(0, 0.0), (0, 1.0)], [0.25] * 3),
        ([(0, 0.9), (1, 0.9)], [0.5] * 3),
    ],
    ids=["no rows", "one outcome", "one score"],
)
def test_degenerate_training_data_yields_valid_probabilities(spark, rows, expected):
    scores = make_df(spark, "id int, score double", enumerate([0.0, 0.3, 1.0, None]))
    calibrated = scores.withColumn(
        "probability",
        Calibration.fit(make_df(spark, SCORED_SCHEMA, rows)).applied("score"),
    )
    assert column(calibrated, "probability", "id") == pytest.approx(
        [*expected, None], abs=1e-4
    )


def test_risk_grade_upper_bound_is_inclusive(spark):
    df = make_df(
        spark,
        "id int, probability double",
        enumerate([0.0, 0.05, 0.051, 0.5, 1.0, None]),
    )
    assert column(
        df.withColumn("grade", assign_risk_grade("probability")), "grade", "id"
    ) == [*"AABEF", None]


def test_expected_losses_require_calibrated_model():
    with pytest.raises(ValueError, match="calibrate it first"):
        compute_expected_losses(Mock(calibration=None), Mock(), 0.5)


def test_saved_model_produces_calibrated_probabilities_and_expected_losses(
    spark, tmp_path
):
    data_dir = write_source_table(
        tmp_path / "in", "card_accounts", make_synthetic_accounts(3000)
    )
    output_dir = str(tmp_path / "out")
    result = jobs.calibrate_model(
        spark, data_dir, output_dir, settings=models.ModelSettings(training_tasks=2)
    )
    scores = result.rows.toPandas().set_index("id")
    test_pdf = scores[scores.split == "test"]
    assert (
        abs(test_pdf.probability.mean() - test_pdf.label.mean())
        < abs(test_pdf.score.mean() - test_pdf.label.mean()) / 2
    )
    assert (
        result.report["calibration_error"]["calibrated"]
        < result.report["calibration_error"]["raw"]
    )
    assert scores.sort_values("score").probability.is_monotonic_increasing

    forecast = jobs.forecast_losses(spark, data_dir, output_dir, loss_given_default=0.5)
    losses = (
        StoredTable(spark, forecast.report["table"]).read().toPandas().set_index("id")
    )
    balances = (
        jobs.read_accounts(spark, data_dir)
        .toPandas()
        .set_index("id")
        .bill_sep.fillna(0)
    )
    assert len(losses) == 3001
    assert np.allclose(losses.probability[scores.index], scores.probability)
    assert np.allclose(
        losses.expected_loss, losses.probability * balances[losses.index] / 2
    )
    loss_by_grade = losses.groupby("grade").expected_loss.sum()
    assert column(forecast.rows, "expected_loss", "grade") == pytest.approx(
        loss_by_grade.tolist()
    )
    assert forecast.report["expected_loss"] == pytest.approx(loss_by_grade.sum())
