"""Tests for fold assignment and out-of-fold scoring on synthetic data."""

from collections import Counter

import pytest

from ledgerloom.operators.splitting import with_folds
from ledgerloom.plans.credit import jobs, models
from ledgerloom.plans.credit.cross_validation import compute_fold_metrics
from ledgerloom.sources.store import StoredTable
from ledgerloom.sources.workspace import checkpoint
from tests.building import (
    as_if_huge,
    make_df,
    write_source_table,
    collect_sorted_tuples,
)
from tests.test_credit import make_synthetic_accounts

SMALL_SETTINGS = models.ModelSettings(training_tasks=2, forest_trees=5, forest_depth=3)


def test_folds_are_stratified_and_independent_of_partitioning(spark):
    df = spark.range(103).selectExpr("id", "int(id < 22) AS label")
    assignments = collect_sorted_tuples(with_folds(df, "label", "id", 4))
    fold_sizes = Counter(row[1:] for row in assignments)
    assert [fold_sizes[label, fold] for label in (0, 1) for fold in range(4)] == [
        21,
        20,
        20,
        20,
        6,
        6,
        5,
        5,
    ]
    with as_if_huge(spark):
        assert (
            collect_sorted_tuples(with_folds(df.repartition(5), "label", "id", 4))
            == assignments
        )


def test_fold_metrics_match_hand_computed_values(spark):
    positive_scores = {("a", 0): 0.9, ("a", 1): 0.5, ("b", 0): 0.1, ("b", 1): 0.5}
    rows = [
        (*key, label, score if label else 0.5)
        for key, score in positive_scores.items()
        for label in (0, 1)
    ]
    metrics_df = compute_fold_metrics(
        make_df(spark, "model string, fold int, label int, score double", rows)
    )
    assert collect_sorted_tuples(
        metrics_df.select("model", "fold", "roc_auc", "place", "mean_roc_auc")
    ) == [
        *[("a", 0, 1.0, 1, 0.75), ("a", 1, 0.5, 1, 0.75)],
        *[("b", 0, 0.0, 2, 0.25), ("b", 1, 0.5, 1, 0.25)],
    ]


def test_each_account_gets_one_out_of_fold_score_per_model(spark, tmp_path):
    data_dir = write_source_table(
        tmp_path, "card_accounts", make_synthetic_accounts(600)
    )
    result = jobs.cross_validate(
        spark, data_dir, f"{tmp_path}/out", n_folds=3, settings=SMALL_SETTINGS
    )
    scores_df = StoredTable(spark, result.report["scores"]).read()
    labelled_df = models.filter_labelled(
        models.select_model_inputs(jobs.read_accounts(spark, data_dir))
    )
    for kind in ("logistic", "forest"):
        assert collect_sorted_tuples(
            scores_df.filter(scores_df.model == kind).select("id")
        ) == collect_sorted_tuples(labelled_df.select("id"))

    first_fold_df = scores_df.filter("model = 'logistic' AND fold = 0")
    train_df = checkpoint(labelled_df.join(first_fold_df, "id", "left_anti"))
    model = models.TrainingSet(
        train_df, dict(train_df.groupBy("label").count().collect())
    ).fit("logistic", SMALL_SETTINGS)
    expected_df = model.score(
        labelled_df.join(first_fold_df, "id", "left_semi")
    ).select("id", "probability")
    assert dict(first_fold_df.select("id", "score").collect()) == pytest.approx(
        dict(expected_df.collect()), abs=1e-4
    )


@pytest.mark.parametrize(
    "options", [{"n_folds": 1}, {"n_folds": 30}, {"kinds": []}, {"kinds": ["guess"]}]
)
def test_rejects_invalid_options_before_training(spark, tmp_path, options):
    with pytest.raises(ValueError):
        jobs.cross_validate(
            spark,
            write_source_table(tmp_path, "card_accounts", make_synthetic_accounts(40)),
            f"{tmp_path}/out",
            **options,
        )
