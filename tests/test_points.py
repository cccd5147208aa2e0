"""Tests for the credit scorecard, using synthetic accounts."""

import pytest

from ledgerloom.operators.binning import MISSING_BIN, Bins
from ledgerloom.plans.credit import jobs, models
from ledgerloom.plans.credit.points import ScorecardSettings, PointsCard
from tests.building import make_df, write_source_table
from tests.test_credit import make_synthetic_accounts


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    data_dir = write_source_table(
        tmp_path_factory.mktemp("accounts"),
        "card_accounts",
        make_synthetic_accounts(1500),
    )
    return data_dir, str(tmp_path_factory.mktemp("results"))


@pytest.fixture(scope="module")
def trained(spark, folders):
    return jobs.train_points_card(spark, *folders)


def test_points_map_to_configured_odds(spark):
    scorecard = PointsCard(
        ScorecardSettings(), Bins({"x": [0.0]}), 600, {"x": [-40, 0, 40]}
    )
    scored = sorted(
        scorecard.score(make_df(spark, "x double", [(None,), (0.0,), (1.0,)]))
        .drop("x")
        .collect()
    )
    assert [row.points for row in scored] == [560, 600, 640]
    assert [row.probability for row in scored] == pytest.approx([1 / 6, 1 / 11, 1 / 21])


def test_scorecard_ranks_test_accounts_without_protected_attributes(trained):
    assert trained.report["test_roc_auc"] > 0.7
    assert not {row.feature for row in trained.rows.collect()} & set(
        ScorecardSettings.excluded
    )


def test_account_points_equal_base_plus_matching_bin_points(spark, folders, trained):
    accounts = (
        models.select_model_inputs(jobs.read_accounts(spark, folders[0]))
        .toPandas()
        .set_index("id")
    )
    scorecard_rows = trained.rows.collect()
    expected = scorecard_rows[0].base_points
    for row in scorecard_rows:
        values = accounts[row.feature]
        in_bin = values.isna() if row.bin == MISSING_BIN else values.notna()
        in_bin &= True if row.above is None else values > row.above
        in_bin &= True if row.up_to is None else values <= row.up_to
        expected += in_bin * row.points

    scored = jobs.award_points(spark, *folders).rows.toPandas().set_index("id")
    assert scored.points.to_dict() == expected.to_dict()
    assert scored.probability.mean() == pytest.approx(scored.label.mean(), abs=0.02)


def test_account_with_all_null_features_is_scored(spark, folders, trained, tmp_path):
    scored = jobs.award_points(
        spark, write_source_table(tmp_path, "card_accounts", [{"id": 1}]), folders[1]
    ).rows.first()
    assert 0 < scored.probability < 1


def test_scorecard_fit_requires_both_classes(spark, folders):
    with pytest.raises(ValueError, match="both outcomes"):
        PointsCard.fit(
            models.select_model_inputs(jobs.read_accounts(spark, folders[0])).where(
                "label = 0"
            )
        )


@pytest.mark.parametrize("settings", [{"doubling_points": 0}, {"excluded": ["gender"]}])
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        ScorecardSettings(**settings)
