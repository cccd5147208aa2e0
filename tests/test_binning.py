"""Tests for binning, weight of evidence (WoE) and population stability index (PSI) on synthetic data."""

from math import inf, log, nan

import numpy as np
import pytest

from ledgerloom.operators.binning import (
    MISSING_BIN,
    Bins,
    compute_population_stability,
    compute_weight_of_evidence,
)
from tests.building import column, make_df


def make_numeric_df(spark, values):
    return make_df(spark, "x double", [(value,) for value in values])


def test_cut_points_are_exact_quantiles_with_partitioned_sort(spark, huge):
    values = np.random.default_rng(1).normal(size=997).round(2)
    expected = np.quantile(values, [0.2, 0.4, 0.6, 0.8], method="inverted_cdf")
    assert Bins.fit(make_numeric_df(spark, values.tolist()), ["x"], 5).cuts == {
        "x": expected.tolist()
    }


def test_skewed_constant_and_all_missing_columns_get_fewer_cut_points(spark):
    df = make_df(
        spark,
        "low int, high int, same int, void double",
        [(0, 1, 7, nan)] * 99 + [(1, 0, 7, None)],
    )
    assert Bins.fit(df, df.columns).cuts == {
        "low": [0],
        "high": [0],
        "same": [7],
        "void": [],
    }


def test_bins_are_right_inclusive_and_null_or_non_finite_values_are_missing(spark):
    values = [-9.0, 1.0, 1.5, 2.0, 9.0, None, nan, inf, -inf]
    binned = make_df(spark, "place int, x double", enumerate(values)).withColumn(
        "bin", Bins({"x": [1.0, 2.0]}).of("x")
    )
    assert column(binned, "bin", "place") == [0, 0, 1, 1, 2, *[MISSING_BIN] * 4]


def test_weight_of_evidence_matches_manual_calculation(spark):
    rows = (
        [(1.0, 0)] * 4
        + [(1.0, 1)]
        + [(5.0, 1)] * 3
        + [(None, 0), (5.0, None), (5.0, 2)]
    )
    actual = sorted(
        compute_weight_of_evidence(
            make_df(spark, "x double, label int", rows), Bins({"x": [1.0]})
        ).collect()
    )
    assert [row[1:6] for row in actual] == [
        (MISSING_BIN, None, None, 1, 0),
        (0, None, 1, 5, 0.2),
        (1, 1, None, 3, 1),
    ]
    shares = [(0.5 / 5.5, 1.5 / 6.5), (1.5 / 5.5, 4.5 / 6.5), (3.5 / 5.5, 0.5 / 6.5)]
    assert [row.evidence for row in actual] == pytest.approx(
        [log(pos / neg) for pos, neg in shares]
    )
    assert actual[0].information_value == pytest.approx(
        sum((pos - neg) * log(pos / neg) for pos, neg in shares)
    )


def test_single_class_has_null_information_value_and_empty_input_has_no_bins(spark):
    df = make_df(spark, "x double, label int", [(1.0, 0), (2.0, 0)])
    assert column(
        compute_weight_of_evidence(df, Bins({"x": [1.0]})), "information_value"
    ) == [None, None]
    assert compute_weight_of_evidence(
        df.limit(0), Bins.fit(df.limit(0), ["x"])
    ).isEmpty()


@pytest.mark.parametrize(
    "current, shift",
    [
        ([0.0, 1.0] * 300, "none"),
        ([0.0] * 300 + [1.0] * 700, "minor"),
        ([5.0] * 100, "major"),
        ([0.0, 1.0, None] * 100, "major"),
        ([], None),
    ],
)
def test_population_shift_is_classified_by_magnitude(spark, current, shift):
    psi_rows = compute_population_stability(
        make_numeric_df(spark, [0.0, 1.0] * 500),
        make_numeric_df(spark, current),
        Bins({"x": [0.0]}),
    ).collect()
    assert {row["shift"] for row in psi_rows} == {shift}
    assert (
        sum(row.n_baseline for row in psi_rows),
        sum(row.n_current for row in psi_rows),
    ) == (1000, len(current))
