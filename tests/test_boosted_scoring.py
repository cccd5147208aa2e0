from unittest.mock import Mock

import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array

from ledgerloom.operators.scaling import Scaler
from ledgerloom.plans.credit import models
from tests.building import column
from tests.test_trees import make_low_cardinality_data, probabilities


def test_large_gbt_model_scores_tree_by_tree_and_matches_mllib(spark, monkeypatch):
    df = make_low_cardinality_data(spark, 1)
    names = list("abcd")
    classifier = GBTClassifier(maxIter=3, maxDepth=6).fit(df)
    expected = probabilities(classifier, df)
    monkeypatch.setattr(models, "MANY_NODES", 100)
    monkeypatch.setattr(
        GBTClassificationModel,
        "transform",
        Mock(side_effect=AssertionError("scores row by row")),
    )

    model = models.DefaultModel(
        "boosted",
        Scaler(names, [0.0] * 4, [1.0] * 4),
        classifier,
        models.ModelSettings(),
    )
    accounts = df.select(
        "id",
        *(
            vector_to_array("features")[index].alias(name)
            for index, name in enumerate(names)
        )
    )
    scored = model.score(accounts)
    actual = column(scored, "probability", "id")
    assert scored.columns == [
        *accounts.columns,
        "probability",
    ] and actual == pytest.approx(expected, abs=1e-14)
    assert (
        column(model.score(accounts.filter("id < 3")), "probability", "id")
        == actual[:3]
    )
