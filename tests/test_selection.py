"""Test model selection on synthetic accounts, using small ensembles to keep the tests fast."""

from collections import Counter
from dataclasses import replace
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from ledgerloom.operators.splitting import stratified_split, with_validation
from ledgerloom.plans.credit import jobs, models
from ledgerloom.plans.credit.selection import (
    BoostingRun,
    ParamGrid,
    SelectionResult,
    select_default_model,
)
from ledgerloom.sources.store import StoredTable
from tests.building import column, make_df, write_source_table, collect_sorted_tuples
from tests.test_credit import make_synthetic_accounts, reference_roc_auc

SMALL_SETTINGS = models.ModelSettings(training_tasks=2, forest_trees=5, forest_depth=3)
GRID = ParamGrid(depths=(2, 1, 2), rounds=(1, 3, 6))


def three_way_split(spark, data_dir):
    split = models.split_accounts(
        models.select_model_inputs(jobs.read_accounts(spark, data_dir))
    )
    return with_validation(split, "label", "id")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_source_table(
        tmp_path_factory.mktemp("accounts"),
        "card_accounts",
        make_synthetic_accounts(1500),
    )


@pytest.fixture(scope="module")
def selected(spark, data_dir, tmp_path_factory):
    """Run model selection and return its output directory, scores and trials."""
    output_dir = str(tmp_path_factory.mktemp("selection"))
    result = jobs.select_model(spark, data_dir, output_dir, GRID, SMALL_SETTINGS)
    scores = result.rows.toPandas().sort_values(["model", "id"], ignore_index=True)
    return (
        output_dir,
        scores,
        collect_sorted_tuples(StoredTable(spark, result.report["trials"]).read()),
    )


def test_validation_split_holds_out_20_percent_of_train_rows_per_label(spark):
    split = stratified_split(
        make_df(spark, "id bigint, label int", enumerate([0] * 104 + [1] * 21)),
        "label",
        "id",
    )
    result = with_validation(split, "label", "id")
    assert result.train_counts == {0: 66, 1: 14}
    assert Counter(
        collect_sorted_tuples(result.rows.where("split = 'validation'").select("label"))
    ) == {(0,): 17, (1,): 3}
    assert collect_sorted_tuples(
        result.rows.where("split = 'test'")
    ) == collect_sorted_tuples(split.rows.where("split = 'test'"))
    assert column(result.rows, "id", "id") == list(range(125))


def test_aucs_match_reference_and_best_validation_model_is_selected(selected):
    _, scores, trials = selected
    assert scores.groupby("id").split.agg(
        ["size", "nunique"]
    ).drop_duplicates().to_numpy().tolist() == [[3, 1]]
    for (_, split_name), group in scores[scores.split != "train"].groupby(
        ["model", "split"]
    ):
        assert group[f"{split_name}_auc"].unique() == pytest.approx(
            [reference_roc_auc(group.label, group.probability)]
        )
    model_summary = scores.groupby("model").first()
    assert scores.chosen.equals(scores.model == model_summary.validation_auc.idxmax())
    assert model_summary.drop("boosted")[["depth", "rounds"]].isna().all(axis=None)

    assert [trial[:2] for trial in trials] == list(product((1, 2), (1, 3, 6)))
    best_trial = max(trials, key=lambda trial: trial[2])
    assert tuple(
        model_summary.loc["boosted", ["depth", "rounds", "validation_auc"]]
    ) == pytest.approx(best_trial)


def test_truncated_ensemble_matches_fit_with_fewer_rounds(spark, data_dir, selected):
    split = three_way_split(spark, data_dir)
    training_set = models.TrainingSet.of(split)
    reference_model = training_set.fit(
        "boosted", replace(SMALL_SETTINGS, boosted_depth=2, boosted_trees=3)
    )
    truncated_model = BoostingRun(training_set, SMALL_SETTINGS, 2, (3, 6)).after(3)
    assert (truncated_model.settings, truncated_model.classifier.getNumTrees) == (
        reference_model.settings,
        3,
    )
    assert collect_sorted_tuples(
        models.predict_defaults(truncated_model, split)
    ) == collect_sorted_tuples(models.predict_defaults(reference_model, split))
    validation = (
        models.predict_defaults(reference_model, split)
        .where("split = 'validation'")
        .toPandas()
    )
    assert (
        2,
        3,
        pytest.approx(reference_roc_auc(validation.label, validation.probability)),
    ) in selected[2]


def test_no_test_label_leakage_into_training_or_selection(spark, data_dir, selected):
    _, scores, trials = selected
    split = three_way_split(spark, data_dir)
    flipped_split = replace(
        split,
        rows=split.rows.withColumn(
            "label", expr("if(split = 'test', 1 - label, label)")
        ),
    )
    flipped_result = select_default_model(flipped_split, GRID, SMALL_SETTINGS)
    flipped_scores = flipped_result.scores.toPandas().sort_values(
        ["model", "id"], ignore_index=True
    )
    assert collect_sorted_tuples(
        flipped_result.trials
    ) == trials and flipped_scores.chosen.equals(scores.chosen)
    assert flipped_scores.probability.tolist() == pytest.approx(
        scores.probability.tolist(), abs=1e-4
    )
    assert flipped_scores.test_auc.tolist() == pytest.approx(
        (1 - scores.test_auc).tolist(), abs=1e-3
    )


def test_saved_best_model_still_scores_accounts_after_failed_rerun(
    spark, data_dir, selected, monkeypatch
):
    output_dir, scores, _ = selected
    best_model = models.DefaultModel.load(
        jobs.get_model_output(spark, output_dir, jobs.CHOSEN)
    )
    unsaveable_model = replace(
        best_model, classifier=Mock(save=Mock(side_effect=OSError("the disk is full")))
    )
    monkeypatch.setattr(
        jobs,
        "select_default_model",
        lambda *_: SelectionResult(unsaveable_model, *[spark.range(1)] * 2, {}),
    )
    with pytest.raises(OSError):
        jobs.select_model(spark, data_dir, output_dir)

    account_scores = (
        jobs.score_accounts(spark, data_dir, output_dir, jobs.CHOSEN)
        .rows.toPandas()
        .set_index("id")
    )
    expected = scores[scores.chosen]
    assert (
        account_scores.probability[expected.id].tolist()
        == expected.probability.tolist()
    )


def test_empty_validation_set_selects_simplest_params_and_first_model_by_name(
    spark, tmp_path
):
    data_dir = write_source_table(
        tmp_path,
        "card_accounts",
        [{"id": n, "age": n, "default_next_month": n % 2} for n in range(4)],
    )
    result = jobs.select_model(
        spark,
        data_dir,
        str(tmp_path / "out"),
        ParamGrid((1, 2), (1, 2)),
        SMALL_SETTINGS,
    )
    assert set(
        collect_sorted_tuples(result.rows.drop("id", "label", "split", "probability"))
    ) == {
        ("boosted", 1, 1, None, None, True),
        ("forest", None, None, None, None, False),
        ("logistic", None, None, None, None, False),
    }


@pytest.mark.parametrize("grid", [{"depths": ()}, {"rounds": (0, 5)}])
def test_rejects_invalid_param_grid(grid):
    with pytest.raises(ValueError):
        ParamGrid(**grid)
