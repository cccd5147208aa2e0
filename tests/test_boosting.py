"""Tests for gradient boosting on large credit portfolios, using synthetic data and a lowered size threshold."""

from unittest.mock import Mock

import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import desc, lit

from ledgerloom.operators import boosting
from ledgerloom.plans.credit import jobs, models
from ledgerloom.sources.saved_models import build_gbt_model
from tests.building import column, write_source_table
from tests.test_credit import make_synthetic_accounts, reference_roc_auc
from tests.test_trees import (
    CLASS_WEIGHTS,
    SMALL_SETTINGS,
    make_low_cardinality_data,
    probabilities,
)


@pytest.fixture
def large_book(tmp_path, monkeypatch):
    monkeypatch.setattr(models, "LARGE_BOOK", 100)
    monkeypatch.setattr(
        models,
        "GBTClassifier",
        Mock(side_effect=AssertionError("too slow for a large book")),
    )
    return write_source_table(tmp_path, "card_accounts", make_synthetic_accounts(1500))


def test_boosting_without_subsampling_matches_mllib(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    df = make_low_cardinality_data(spark, 1)
    expected = GBTClassifier(
        weightCol="weight", maxIter=5, maxDepth=3, stepSize=0.3
    ).fit(df)
    actual = build_gbt_model(
        spark, *boosting.boost(df, CLASS_WEIGHTS, 5, 3, 0.3, 1, 1, seed=0)
    )
    assert probabilities(actual, df) == pytest.approx(
        probabilities(expected, df), abs=1e-7
    )


def test_subsampling_depends_on_seed_not_parallelism(spark, monkeypatch):
    def fit_node_means(parallelism, seed):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        fitted_trees, _, _ = boosting.boost(
            make_low_cardinality_data(spark, 1),
            CLASS_WEIGHTS,
            2,
            2,
            0.3,
            0.8,
            0.75,
            seed,
        )
        assert [tree.sums[0, 0] for tree in fitted_trees] == pytest.approx(
            [2400, 2400], abs=80
        )
        return [tree.means.tolist() for tree in fitted_trees]

    assert fit_node_means(1, 7) == fit_node_means(3, 7) != fit_node_means(3, -7)


def test_large_portfolio_final_staged_auc_matches_model_auc(
    spark, large_book, tmp_path
):
    test_pdf = (
        jobs.train_model(spark, large_book, str(tmp_path), settings=SMALL_SETTINGS)
        .rows.where("split = 'test'")
        .toPandas()
    )
    final_stage = max(jobs.load_explainer(spark, str(tmp_path)).staged_auc().collect())
    assert (
        final_stage
        == pytest.approx(
            (4, len(test_pdf), reference_roc_auc(test_pdf.label, test_pdf.probability))
        )
        and final_stage.roc_auc > 0.8
    )


def test_early_stopping_matches_mllib(spark):
    train_df = make_low_cardinality_data(spark, 1)
    validation_df = make_low_cardinality_data(spark, 2)
    combined_df = train_df.withColumn("watched", lit(False)).union(
        validation_df.withColumn("watched", lit(True))
    )
    stopping_params = {"validationIndicatorCol": "watched", "validationTol": 0.004}
    expected = GBTClassifier(
        weightCol="weight", maxIter=20, maxDepth=2, stepSize=0.5, **stopping_params
    ).fit(combined_df)
    actual = build_gbt_model(
        spark,
        *boosting.boost(
            train_df, CLASS_WEIGHTS, 20, 2, 0.5, 1, 1, 0, validation_df, 0.004
        )
    )
    assert 1 < actual.getNumTrees == expected.getNumTrees < 20
    assert probabilities(actual, validation_df) == pytest.approx(
        probabilities(expected, validation_df), abs=1e-7
    )


def test_large_portfolio_training_stops_early_on_validation_set(
    spark, large_book, tmp_path
):
    result = jobs.boost_until_flat(
        spark, large_book, str(tmp_path), least_gain=0.5, settings=SMALL_SETTINGS
    )
    assert set(column(result.rows, "n_trees")) == {1}


def test_large_portfolio_diagnostic_curves_have_one_point_per_test_account(
    spark, large_book, tmp_path
):
    curves = jobs.diagnose_models(
        spark, large_book, str(tmp_path), settings=SMALL_SETTINGS
    ).rows.where("line = 'curve'")
    n_test = sum(
        models.split_accounts(
            jobs.read_accounts(spark, large_book)
        ).test_counts.values()
    )
    assert dict(curves.groupBy("model").count().collect()) == dict.fromkeys(
        models.MODEL_TYPES, n_test
    )


def test_large_portfolio_study_uses_all_labelled_accounts_for_every_model(
    spark, large_book, tmp_path
):
    study = jobs.study_models(
        spark, large_book, str(tmp_path), settings=SMALL_SETTINGS
    ).rows.collect()
    assert {row.model: row.n_train + row.n_test for row in study} == dict.fromkeys(
        models.MODEL_TYPES, 1451
    )
    assert min(row.roc_auc for row in study) > 0.8


def test_large_portfolio_riskiest_account_attributions_sum_to_log_odds(
    spark, large_book, tmp_path
):
    test_df = jobs.train_model(
        spark, large_book, str(tmp_path), settings=SMALL_SETTINGS
    ).rows.where("split = 'test'")
    riskiest = (
        test_df.orderBy(desc("probability"), "id")
        .selectExpr("id", "ln(probability / (1 - probability))")
        .first()
    )
    attributions = (
        jobs.load_explainer(spark, str(tmp_path)).riskiest_account().toPandas()
    )
    assert attributions.id.tolist() == [riskiest.id] * 30
    assert attributions.base_value[
        0
    ] + attributions.contribution.sum() == pytest.approx(riskiest[1], abs=1e-9)


def test_large_portfolio_scores_are_unchanged_after_model_reload(
    spark, large_book, tmp_path
):
    original_scores = jobs.train_model(
        spark, large_book, str(tmp_path), settings=SMALL_SETTINGS
    ).rows
    rescored = jobs.score_accounts(spark, large_book, str(tmp_path)).rows
    assert rescored.count() == 1501
    assert column(rescored.where("label IS NOT NULL"), "probability", "id") == column(
        original_scores, "probability", "id"
    )


def test_large_portfolio_training_runs_all_rounds_and_scores_each_labelled_account(
    spark, large_book, tmp_path
):
    scores = jobs.train_model(
        spark, large_book, str(tmp_path), settings=SMALL_SETTINGS
    ).rows.toPandas()
    classifier = models.DefaultModel.load(
        jobs.get_model_output(spark, str(tmp_path), "boosted")
    ).classifier
    assert [tree.depth for tree in classifier.trees] == [
        3
    ] * 4 and classifier.treeWeights == [1, 0.05, 0.05, 0.05]
    assert (
        len(scores) == scores.id.nunique() == 1451
        and scores.probability.between(0, 1).all()
    )


def test_large_portfolio_feature_importance_uses_all_test_set_contributions(
    spark, large_book, tmp_path
):
    n_test = jobs.train_model(
        spark, large_book, str(tmp_path), settings=SMALL_SETTINGS
    ).report["test"]["rows"]
    attributions = jobs.load_explainer(spark, str(tmp_path)).attributions().toPandas()
    ranking = (
        jobs.explain_model(spark, str(tmp_path)).rows.toPandas().sort_values("place")
    )
    expected = (
        attributions.contribution.abs()
        .groupby(attributions.feature)
        .mean()
        .nlargest(20)
    )
    assert ranking.importance.tolist() == pytest.approx(expected.tolist()) and set(
        ranking.n_accounts
    ) == {n_test}
