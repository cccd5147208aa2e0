"""Tests for gradient boosting with validation-based early stopping on synthetic accounts."""

import pytest
from pyspark.sql.functions import expr

from ledgerloom.plans.credit import jobs, models
from tests.building import write_source_table
from tests.test_credit import make_synthetic_accounts

SMALL_SETTINGS = models.ModelSettings(
    training_tasks=2, boosted_trees=40, boosted_depth=2, learning_rate=0.3
)


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("results"))


@pytest.fixture(scope="module")
def stopped(spark, tmp_path_factory, output_dir):
    data_dir = write_source_table(
        tmp_path_factory.mktemp("accounts"),
        "card_accounts",
        make_synthetic_accounts(1500),
    )
    return jobs.boost_until_flat(spark, data_dir, output_dir, settings=SMALL_SETTINGS)


@pytest.fixture(scope="module")
def train_rows(spark, output_dir, stopped):
    return models.load_split(
        jobs.get_model_output(spark, output_dir, "boosted")
    ).filter("split = 'train'")


@pytest.fixture(scope="module")
def training(train_rows):
    return models.TrainingSet(
        train_rows, dict(train_rows.groupBy("label").count().collect())
    )


def test_early_stopped_model_matches_regular_fit_with_same_tree_count(
    spark, output_dir, stopped, training, train_rows
):
    settings = models.DefaultModel.load(
        jobs.get_model_output(spark, output_dir, "boosted")
    ).settings
    assert (
        settings.boosted_trees
        == stopped.report["n_trees"]
        < SMALL_SETTINGS.boosted_trees
    )
    expected_df = (
        training.fit("boosted", settings).score(train_rows).select("id", "probability")
    )
    actual_df = stopped.rows.filter("split = 'train'").select("id", "probability")
    assert dict(actual_df.collect()) == pytest.approx(dict(expected_df.collect()))


def test_explainer_supports_early_stopped_model(spark, output_dir, stopped):
    final_stage = max(jobs.load_explainer(spark, output_dir).staged_auc().collect())
    assert final_stage.n_trees == stopped.report["n_trees"]
    assert final_stage.roc_auc == pytest.approx(stopped.report["roc_auc"]["test"])


@pytest.mark.parametrize("label, n_trees", [("label", 5), ("1 - label", 1)])
def test_validation_labels_determine_stopping_iteration(
    training, train_rows, label, n_trees
):
    settings = models.ModelSettings(
        training_tasks=2, boosted_trees=5, boosted_depth=1, row_share=1, feature_share=1
    )
    model = training.boost_while_improving(
        train_rows.withColumn("label", expr(label)), settings
    )
    assert model.settings.boosted_trees == n_trees


def test_rejects_empty_validation_set(training, train_rows):
    with pytest.raises(ValueError, match="no validation accounts"):
        training.boost_while_improving(train_rows.limit(0))
