"""Tests for training on large portfolios, using synthetic accounts and a lowered size threshold."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from ledgerloom.operators import trees
from ledgerloom.plans.credit import jobs, models
from ledgerloom.plans.credit.selection import ParamGrid
from ledgerloom.sources.saved_models import build_forest_model, strip_training_summary
from tests.building import column, make_df, write_source_table
from tests.test_credit import make_synthetic_accounts

CLASS_WEIGHTS = np.array([1.0, 2.3])
SMALL_SETTINGS = models.ModelSettings(
    training_tasks=2, forest_trees=10, forest_depth=4, boosted_trees=4, boosted_depth=3
)


def make_low_cardinality_data(spark, seed):
    """Build training data with so few distinct feature values that all trainers evaluate the same split thresholds."""
    rng = np.random.default_rng(seed)
    features = rng.integers(6, size=(3000, 4)).astype(float)
    labels = (
        features[:, 0] + features[:, 1] * features[:, 2] / 4 + rng.normal(0, 3, 3000)
        > 5
    ).astype(int)
    data = zip(
        range(3000), labels.tolist(), CLASS_WEIGHTS[labels].tolist(), features.tolist()
    )
    data = make_df(
        spark, "id int, label int, weight double, features array<double>", data
    )
    return data.withColumn("features", array_to_vector("features")).repartition(3, "id")


def probabilities(classifier, df):
    return column(
        classifier.transform(df).select(
            "id", vector_to_array("probability")[1].alias("p")
        ),
        "p",
        "id",
    )


@pytest.fixture
def large_book(tmp_path, monkeypatch):
    monkeypatch.setattr(models, "LARGE_BOOK", 100)
    monkeypatch.setattr(
        models,
        "RandomForestClassifier",
        Mock(side_effect=AssertionError("keeps too much per row")),
    )
    return write_source_table(tmp_path, "card_accounts", make_synthetic_accounts(1500))


def test_tree_matches_mllib_without_sampling(spark):
    train_df = make_low_cardinality_data(spark, 1)
    params = {
        "maxDepth": 5,
        "minInstancesPerNode": 20,
        "featureSubsetStrategy": "all",
        "bootstrap": False,
    }
    expected = strip_training_summary(
        spark,
        RandomForestClassifier(weightCol="weight", numTrees=1, **params).fit(train_df),
    )

    thresholds = trees.compute_bin_thresholds(train_df, CLASS_WEIGHTS)
    tree = trees.GrownTree([0], CLASS_WEIGHTS, 4, 4, 20)
    trees.grow_trees(
        trees.build_binned_blocks(train_df, thresholds),
        [tree],
        5,
        lambda rng, n_rows: np.ones(n_rows),
    )
    tree.merge_agreeing_leaves()
    actual = build_forest_model(spark, [tree], thresholds)
    assert probabilities(actual, train_df) == pytest.approx(
        probabilities(expected, train_df), abs=1e-12
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )


def test_bins_are_equal_frequency_and_isolate_frequent_values(spark):
    df = spark.range(0, 32_000, numPartitions=3).selectExpr(
        "0 AS label", "array(double(id), least(id, 16000)) AS x"
    )
    uniform_thresholds, capped_thresholds = trees.compute_bin_thresholds(
        df.withColumn("features", array_to_vector("x")), CLASS_WEIGHTS
    )
    assert uniform_thresholds == pytest.approx(np.arange(1, 32) * 1000, abs=30)
    assert (
        capped_thresholds == pytest.approx(np.arange(1, 17) * 1000, abs=30)
        and capped_thresholds[-1] < 16_000
    )


def test_large_portfolio_cross_validation_does_not_checkpoint_each_fit(
    spark, large_book, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        models, "checkpoint", Mock(side_effect=AssertionError("stays on disk"))
    )
    result = jobs.cross_validate(
        spark, large_book, f"{tmp_path}/out", n_folds=2, settings=SMALL_SETTINGS
    )
    assert sum(column(result.rows, "n")) == 2 * 1451
    assert min(result.report["mean_roc_auc"].values()) > 0.8


def test_default_training_partitions_scale_with_row_count(
    spark, large_book, monkeypatch
):
    monkeypatch.setattr(
        models.TrainingSet,
        "_fit_forest",
        lambda self, df, settings: df.rdd.getNumPartitions(),
    )
    inputs_df = models.select_model_inputs(jobs.read_accounts(spark, large_book))
    assert [
        models.TrainingSet(inputs_df, {0: n, 1: n}).fit("forest").classifier
        for n in (10, 10**6)
    ] == [8, 40]


def test_seeded_large_forest_is_deterministic_across_cluster_sizes(
    spark, large_book, monkeypatch
):
    split_df = models.split_accounts(
        models.select_model_inputs(jobs.read_accounts(spark, large_book))
    )
    training_set = models.TrainingSet.of(split_df)
    scores_by_run = []
    for parallelism, trees_per_pass in [(1, 10), (5, 6)]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        monkeypatch.setattr(trees, "TREES_PER_PASS", trees_per_pass)
        monkeypatch.setattr(trees, "DIRECT_TASKS", 1)
        scores_by_run.append(
            column(
                models.predict_defaults(
                    training_set.fit("forest", SMALL_SETTINGS), split_df
                ),
                "probability",
                "id",
            )
        )
    assert scores_by_run[0] == scores_by_run[1]


def test_large_forest_ranking_includes_all_features(spark, large_book, tmp_path):
    jobs.train_model(spark, large_book, str(tmp_path), "forest", SMALL_SETTINGS)
    ranking = sorted(
        jobs.rank_features(spark, str(tmp_path), n_shuffles=1).rows.collect()
    )
    assert [row.place for row in ranking] == list(range(1, 31))
    assert ranking[0].auc_loss > 0.005 and ranking[0].roc_auc > 0.8


def test_large_portfolio_model_selection_scores_all_accounts_with_each_model(
    spark, large_book, tmp_path
):
    result = jobs.select_model(
        spark, large_book, str(tmp_path), ParamGrid((1, 2), (2, 3)), SMALL_SETTINGS
    )
    validation_aucs = {
        model_type: auc_by_split["validation"]
        for model_type, auc_by_split in result.report["roc_auc"].items()
    }
    assert dict(result.rows.groupBy("model").count().collect()) == dict.fromkeys(
        models.MODEL_TYPES, 1451
    )
    assert (
        validation_aucs[result.report["chosen"]] == max(validation_aucs.values()) > 0.8
    )
