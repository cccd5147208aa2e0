"""Constant values must be detected even when a group spans multiple partitions."""

from itertools import permutations

import pytest
from pyspark.sql.functions import isnotnull

from ledgerloom.functions.statistics import excess_kurtosis
from ledgerloom.operators.correlation import column_correlations
from ledgerloom.operators.scaling import Scaler
from ledgerloom.plans.policy import studies
from tests.building import column

N_CONSTANTS = 200


@pytest.fixture
def events(spark, huge):
    """Return events with one ``constant`` value per ticker, except in rows where ``varying`` is null."""
    return spark.range(0, 9001, 1, 7).selectExpr(
        *[
            "'m' AS market",
            "'Neutral' AS stance",
            f"pmod(hash(id), {N_CONSTANTS}) AS ticker",
        ],
        "if(id % 9 = 0, NULL, sin(id)) AS varying",
        "if(id % 9 = 0, id, 0.1D + ticker * 0.37D) AS constant",
    )


@pytest.fixture
def constant_columns(spark, huge):
    return spark.range(0, 101, 1, 7).selectExpr(
        *(f"{0.1 + n * 0.37}D AS c{n}" for n in range(N_CONSTANTS))
    )


@pytest.mark.parametrize(
    "constant, varying", list(permutations(["uncertainty_count", "volatility"]))
)
def test_correlation_is_null_for_constant_column(events, constant, varying):
    renamed_df = events.withColumnsRenamed({"constant": constant, "varying": varying})
    assert (
        column(studies.volatility_by_uncertainty(renamed_df), "r")
        == [None] * N_CONSTANTS
    )


def test_regression_coefficients_are_null_for_constant_scores(events):
    regression_df = studies.returns_by_stance(
        events.withColumnsRenamed({"constant": "net_hawk_score", "varying": "day0_ret"})
    )
    assert (
        regression_df.select("slope", "intercept").collect()
        == [(None, None)] * N_CONSTANTS
    )


def test_excess_kurtosis_is_zero_for_constant_column(events):
    kurtosis_df = (
        events.dropna()
        .groupBy("ticker")
        .agg(excess_kurtosis("constant").alias("kurtosis"))
    )
    assert column(kurtosis_df, "kurtosis") == [0] * N_CONSTANTS


def test_correlation_matrix_is_null_for_constant_columns(constant_columns):
    assert (
        column_correlations(constant_columns, constant_columns.columns)
        .filter(isnotnull("r"))
        .count()
        == 0
    )


def test_constant_features_are_only_centred(constant_columns):
    scaler = Scaler.fit(constant_columns, constant_columns.columns)
    assert (scaler.means, scaler.deviations) == (
        list(constant_columns.first()),
        [0] * N_CONSTANTS,
    )
