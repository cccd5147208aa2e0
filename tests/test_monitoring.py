"""Tests for drift, flag rates and partial dependence of a saved model, using synthetic accounts."""

import json
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import avg, col, expr, lit

from ledgerloom.cli import main
from ledgerloom.operators.dependence import partial_dependence
from ledgerloom.plans.credit import jobs, models
from ledgerloom.plans.credit.explanation import compute_partial_dependence
from ledgerloom.plans.credit.monitoring import UNKNOWN, compute_flag_rates_by_group
from ledgerloom.sources.tables import read_table
from tests.building import make_df, write_source_table, collect_sorted_tuples
from tests.test_credit import make_synthetic_accounts

SMALL_SETTINGS = models.ModelSettings(training_tasks=2, forest_trees=10, forest_depth=4)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_source_table(
        tmp_path_factory.mktemp("accounts"),
        "card_accounts",
        make_synthetic_accounts(2500),
    )


@pytest.fixture(scope="module")
def output_dir(spark, data_dir, tmp_path_factory):
    results_dir = str(tmp_path_factory.mktemp("results"))
    jobs.train_model(spark, data_dir, results_dir, "forest", SMALL_SETTINGS)
    return results_dir


def test_unchanged_accounts_show_no_drift(spark, data_dir, output_dir):
    result = jobs.monitor_model(spark, data_dir, output_dir, "forest")
    assert result.report["shifted"] == {}
    assert {row.feature for row in result.rows.collect()} == {
        *models.MODEL_FEATURES,
        "probability",
    }


def test_increased_delinquency_causes_payment_status_and_score_drift(
    spark, data_dir, output_dir, tmp_path, capsys
):
    delinquent_df = read_table(spark, data_dir, "card_accounts").withColumn(
        "pay_0", col("pay_0") + 3
    )
    delinquent_df.write.parquet(f"{tmp_path}/card_accounts.parquet")
    main(
        [
            "monitor-model",
            "--data-dir",
            str(tmp_path),
            "--output-dir",
            output_dir,
            "--kind",
            "forest",
        ]
    )
    drift = json.loads(capsys.readouterr().out)["shifted"]
    assert drift["pay_sep"] == drift["probability"] == "major"
    assert "age" not in drift


def test_flag_rates_match_hand_computed_values(spark):
    cases = [
        (1, 0, 0.5),
        (1, 0, 0.1),
        (1, 1, 0.9),
        (1, 1, 0.9),
        (2, 0, 0.1),
        (2, 1, 0.9),
        (None, 0, 0.1),
        (7, 0, 0.1),
    ]
    accounts_df = make_df(
        spark,
        "card_accounts",
        [{"id": i, "sex": row[0]} for i, row in enumerate(cases)],
    )
    scores = [("m", i, *row[1:]) for i, row in enumerate(cases)] + [("m", 99, 0, 0.1)]
    scored_df = make_df(spark, "model string, id long, label int, score double", scores)
    rates_df = compute_flag_rates_by_group(scored_df, accounts_df, least_accounts=2)
    assert collect_sorted_tuples(
        rates_df.filter("trait = 'sex'").drop("model", "trait")
    ) == [
        ("Female", 2, 0.5, 0.5, 1.0, 0.0, 1.0, 0.0),
        ("Male", 4, 0.5, 0.75, 1.0, 0.5, 0.5, 0.5),
        (UNKNOWN, 3, 0.0, 0.0, None, 0.0, 2.0, 0.0),
    ]
    assert collect_sorted_tuples(
        rates_df.filter("trait = 'age'").select("segment", "n", "pass_ratio")
    ) == [(UNKNOWN, 9, None)]


def test_flag_counts_sum_to_test_set_total_for_each_attribute(spark, output_dir):
    model_output = jobs.get_model_output(spark, output_dir, "forest")
    scored_df = models.DefaultModel.load(model_output).score(
        models.load_test_accounts(model_output)
    )
    n_flagged = scored_df.filter("probability >= 0.5").count()
    rates_df = jobs.audit_flags(spark, output_dir, "forest", 0.5).rows
    flag_counts = rates_df.groupBy("trait").agg(expr("sum(n * flag_rate)")).collect()
    assert dict(flag_counts) == pytest.approx(
        dict.fromkeys(["sex", "education", "marriage", "age"], n_flagged)
    )


def test_partial_dependence_of_product_matches_hand_computed_values(spark):
    def score_product(df, inputs):
        return df.withColumn("probability", inputs[0] * inputs[1])

    df = make_df(spark, "inputs array<double>", [([1.0, 2.0],), ([3.0, 4.0],)])
    expected = [(0, 0, 2, 0.0, -7.0, 5.0), (0, 1, 2, 6.0, -1.0, 3.0)]
    assert (
        collect_sorted_tuples(partial_dependence(df, [[0.0, 2.0], []], score_product))
        == expected
    )
    assert partial_dependence(df, [[], []], score_product).isEmpty()
    assert partial_dependence(df.limit(0), [[1.0], []], score_product).isEmpty()


def test_partial_dependence_equals_mean_score_with_feature_fixed(spark, output_dir):
    model_output = jobs.get_model_output(spark, output_dir, "forest")
    model = models.DefaultModel.load(model_output)
    accounts_df = models.load_test_accounts(model_output)
    curve = sorted(
        jobs.trace_features(spark, output_dir, n_bins=4)
        .rows.filter("feature = 'pay_sep'")
        .collect()
    )
    for point in curve:
        scored_df = model.score(accounts_df.withColumn("pay_sep", lit(point.value)))
        assert point.mean_probability == pytest.approx(
            scored_df.agg(avg("probability")).first()[0]
        )
    assert curve[-1].mean_probability > curve[0].mean_probability


def test_forest_partial_dependence_scores_each_account_once(
    spark, output_dir, monkeypatch
):
    model_output = jobs.get_model_output(spark, output_dir, "forest")
    model = models.DefaultModel.load(model_output)
    accounts_df = models.load_test_accounts(model_output)
    expected = collect_sorted_tuples(
        compute_partial_dependence(
            replace(model, settings=replace(SMALL_SETTINGS, forest_depth=9)),
            accounts_df,
            4,
        )
    )
    monkeypatch.setattr(
        model.classifier, "transform", Mock(side_effect=model.classifier.transform)
    )
    assert collect_sorted_tuples(compute_partial_dependence(model, accounts_df, 4)) == [
        pytest.approx(row, abs=1e-12) for row in expected
    ]
    assert model.classifier.transform.call_count == 1
