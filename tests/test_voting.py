"""Tests for scoring large forests, using synthetic rows and trees."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array

from ledgerloom.operators.scaling import Scaler
from ledgerloom.operators.voting import Forest
from ledgerloom.plans.credit import models
from ledgerloom.plans.credit.explanation import compute_permutation_importance
from ledgerloom.sources.saved_models import strip_training_summary
from tests.building import column
from tests.test_attribution import N_FEATURES, predict_row
from tests.test_branches import random_nodes_with_many_thresholds
from tests.test_trees import make_low_cardinality_data, probabilities


@pytest.mark.parametrize("depth, n_rows", [(0, 1), (3, 64), (8, 333), (10, 333)])
def test_forest_averages_leaf_probabilities_per_row(depth, n_rows):
    rng = np.random.default_rng(depth)
    features = rng.integers(31, size=(N_FEATURES, n_rows)).astype(float)
    tree_structures = [random_nodes_with_many_thresholds(rng, depth) for _ in range(3)]
    trees = [
        {index: node | {"value": rng.random(2)} for index, node in nodes.items()}
        for nodes in tree_structures
    ]
    leaf_weights = np.array(
        [[predict_row(nodes, row) for row in features.T] for nodes in trees]
    )
    expected = (leaf_weights[..., 1] / leaf_weights.sum(axis=-1)).mean(axis=0)
    assert Forest.from_nodes(trees).probabilities(features) == pytest.approx(
        expected, abs=1e-15
    )


def test_vectorized_large_forest_matches_mllib_scores_and_feature_ranking(
    spark, monkeypatch
):
    train_df = make_low_cardinality_data(spark, 1)
    feature_names = list("abcd")
    classifier = strip_training_summary(
        spark,
        RandomForestClassifier(weightCol="weight", numTrees=7, maxDepth=8).fit(
            train_df
        ),
    )
    model = models.DefaultModel(
        "forest",
        Scaler(feature_names, [0.0] * 4, [1.0] * 4),
        classifier,
        models.ModelSettings(),
    )
    feature_cols = (
        vector_to_array("features")[index].alias(name)
        for index, name in enumerate(feature_names)
    )
    accounts_df = train_df.select("id", "label", *feature_cols)
    expected_scores = probabilities(classifier, train_df)
    expected_ranking = sorted(
        compute_permutation_importance(model, accounts_df, 1).collect()
    )

    monkeypatch.setattr(models, "MANY_NODES", 100)
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "transform",
        Mock(side_effect=AssertionError("row by row")),
    )
    scored_df = model.score(accounts_df)
    assert (
        scored_df.columns == [*accounts_df.columns, "probability"]
        and column(scored_df, "probability", "id") == expected_scores
    )
    assert (
        sorted(compute_permutation_importance(model, accounts_df, 1).collect())
        == expected_ranking
    )
    assert model.score(accounts_df.filter("id < 0")).collect() == []
