"""Test reason codes and permutation importance on synthetic data."""

from itertools import chain
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from ledgerloom.operators.permutation import (
    permutation_importance,
    with_permuted_inputs,
)
from ledgerloom.plans.credit import jobs, models
from ledgerloom.plans.credit.features import MODEL_FEATURES
from ledgerloom.plans.credit.reasons import REASON_FEATURES, compute_reason_codes
from tests.building import as_if_huge, make_df, write_source_table
from tests.test_credit import make_synthetic_accounts, reference_roc_auc

SMALL_SETTINGS = models.ModelSettings(training_tasks=2, forest_trees=10, forest_depth=4)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_source_table(
        tmp_path_factory.mktemp("accounts"),
        "card_accounts",
        make_synthetic_accounts(1500),
    )


def test_each_feature_maps_to_exactly_one_reason_code():
    assert sorted(chain(*REASON_FEATURES.values())) == sorted(MODEL_FEATURES)


def test_reason_codes_require_logistic_model():
    with pytest.raises(ValueError, match="not a forest one"):
        compute_reason_codes(Mock(kind="forest"), Mock())


def test_reason_codes_are_top_log_odds_contributions(spark, data_dir, tmp_path):
    jobs.train_model(spark, data_dir, str(tmp_path), "logistic", SMALL_SETTINGS)
    actual = (
        jobs.give_reasons(spark, data_dir, str(tmp_path), n_reasons=2)
        .rows.toPandas()
        .sort_values(["id", "place"])
    )
    model = models.DefaultModel.load(
        jobs.get_model_output(spark, str(tmp_path), "logistic")
    )
    scored = (
        model.score(models.select_model_inputs(jobs.read_accounts(spark, data_dir)))
        .toPandas()
        .set_index("id")
    )
    scaled = (scored[MODEL_FEATURES] - model.scaler.means) / [
        stddev or 1 for stddev in model.scaler.deviations
    ]
    feature_contributions = (
        scaled.fillna(0) * models.get_logistic_weights(model.classifier)[0]
    )
    reason_contributions = pd.DataFrame(
        {
            reason: feature_contributions[features].sum(axis=1)
            for reason, features in REASON_FEATURES.items()
        }
    ).stack()
    expected = (
        reason_contributions[reason_contributions > 0]
        .sort_values(ascending=False)
        .groupby("id")
        .head(2)
    )

    assert actual.dropna().set_index(
        ["id", "reason"]
    ).contribution.to_dict() == pytest.approx(expected.to_dict())
    assert set(actual.id) == set(scored.index)
    assert np.allclose(actual.probability, scored.probability[actual.id])
    assert (actual.groupby("id").contribution.diff().dropna() <= 0).all()


def test_auc_losses_match_numpy_reference_on_same_permutations(spark):
    rng = np.random.default_rng(3)
    inputs = rng.random((60, 3))
    labels = (inputs[:, 0] + rng.normal(0, 0.2, 60) > 0.5).astype(int)
    df = make_df(
        spark,
        "id bigint, label int, inputs array<double>",
        zip(range(60), labels.tolist(), inputs.tolist()),
    )
    with as_if_huge(spark):
        permutations = with_permuted_inputs(df, 2, seed=1).toPandas().sort_values("id")

    weights, losses = np.array([0.75, 0.25, 0]), []
    for _, permutation in permutations.groupby("shuffle"):
        permuted_inputs = np.stack(permutation.borrowed)
        assert (
            sorted(permuted_inputs.tolist()) == sorted(inputs.tolist())
            and (permuted_inputs != inputs).all()
        )
        variants = [
            np.where(np.arange(3) == index, permuted_inputs, inputs)
            for index in range(3)
        ]
        losses.append(
            [
                reference_roc_auc(labels, inputs @ weights)
                - reference_roc_auc(labels, variant @ weights)
                for variant in variants
            ]
        )

    def score(variants_df, features):
        return variants_df.withColumn(
            "probability", features[0] * 0.75 + features[1] * 0.25
        )

    actual = (
        permutation_importance(df, "abc", score, 2, seed=1)
        .toPandas()
        .set_index("feature")
        .sort_index()
    )
    assert np.allclose(actual.auc_loss, np.mean(losses, axis=0))
    assert np.allclose(actual.auc_loss_spread, np.std(losses, axis=0, ddof=1))
    assert (actual.place["a"], actual.auc_loss["c"]) == (1, 0)


def test_predictive_payment_status_ranks_first_for_saved_forest(
    spark, data_dir, tmp_path
):
    test_predictions = (
        jobs.train_model(spark, data_dir, str(tmp_path), "forest", SMALL_SETTINGS)
        .rows.where("split = 'test'")
        .toPandas()
    )
    ranking = (
        jobs.rank_features(spark, str(tmp_path))
        .rows.toPandas()
        .sort_values("place", ignore_index=True)
    )
    assert (
        sorted(ranking.feature) == sorted(MODEL_FEATURES)
        and ranking.feature[0] == "pay_sep"
    )
    assert np.allclose(
        ranking[["n", "roc_auc"]],
        [
            len(test_predictions),
            reference_roc_auc(test_predictions.label, test_predictions.probability),
        ],
    )
