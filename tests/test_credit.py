"""Credit model tests using synthetic accounts with a known signal and small ensembles for speed."""

from functools import partial
from math import exp
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr, lit

from ledgerloom.operators.evaluation import CostModel
from ledgerloom.operators.scaling import Scaler
from ledgerloom.operators.splitting import (
    balanced_weight,
    positive_weight,
    stratified_split,
)
from ledgerloom.plans.credit import jobs, models, queries
from ledgerloom.plans.credit.features import MODEL_FEATURES
from ledgerloom.sources.store import StoredTable
from tests.building import column, make_df, write_source_table, collect_sorted_tuples

SMALL_SETTINGS = models.ModelSettings(forest_trees=20, boosted_trees=7, boosted_depth=3)


def make_synthetic_accounts(n):
    """Yield accounts whose default probability rises with the latest repayment status and credit utilisation."""
    rng = np.random.default_rng(11)
    for account_id in range(n):
        statuses = rng.integers(-2, 4, 6).tolist()
        utilisation = rng.random()
        label = int(
            rng.random() < 1 / (1 + exp(4.5 - 0.7 * statuses[0] - 5 * utilisation))
        )
        bills = (1000 * utilisation * rng.uniform(0.9, 1.1, 6)).tolist()
        payments = rng.uniform(0, 300, 6).tolist()
        age = None if account_id % 17 == 0 else int(rng.integers(20, 70))
        outcome = label if account_id % 30 else None
        yield (
            account_id,
            1000.0,
            1,
            account_id % 7,
            account_id % 4,
            age,
            *statuses,
            *bills,
            *payments,
            outcome,
        )
    yield {"id": n, "default_next_month": 0}


def reference_roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_source_table(
        tmp_path_factory.mktemp("accounts"),
        "card_accounts",
        make_synthetic_accounts(1500),
    )


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    """Return a saved boosted model's output directory and the predictions it made before being saved."""
    output_dir = str(tmp_path_factory.mktemp("boosted"))
    return output_dir, jobs.train_model(
        spark, data_dir, output_dir, settings=SMALL_SETTINGS
    ).rows.toPandas().set_index("id")


def test_load_accounts_reuses_only_committed_output(spark, tmp_path):
    # Simulate files left by a run that was interrupted before committing.
    write_source_table(
        tmp_path / "out/accounts_raw/data-unfinished", "card_accounts", [{"id": 99}]
    )
    labels = enumerate([1, 0, 0, None])
    write_source_table(
        tmp_path / "in",
        "card_accounts",
        [{"id": n, "age": n, "default_next_month": label} for n, label in labels],
    )
    first_run = jobs.load_accounts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert first_run.report == {
        "n_accounts": 4,
        "share_default": 0.25,
        "share_no_default": 0.5,
        "share_unlabelled": 0.25,
    }
    second_run = jobs.load_accounts(
        spark, str(tmp_path / "gone"), str(tmp_path / "out")
    )
    assert column(second_run.rows, "id", "id") == [0, 1, 2, 3]


def test_stratified_split_is_exact_deterministic_and_unbiased_by_id(spark, huge):
    df = make_df(
        spark, "id bigint, label int", enumerate([0] * 1003 + [1] * 202 + [2] * 2)
    )
    split = stratified_split(df, "label", "id")
    assert split.test_counts == {0: 201, 1: 40, 2: 0}
    test_ids = column(split.rows.where("split = 'test'"), "id", "id")
    assert len(test_ids) == 241 and 500 < np.mean(test_ids) < 700
    assert collect_sorted_tuples(
        stratified_split(df.repartition(5), "label", "id").rows
    ) == collect_sorted_tuples(split.rows)
    assert collect_sorted_tuples(
        stratified_split(df, "label", "id", seed=1).rows
    ) != collect_sorted_tuples(split.rows)


def test_class_weights(spark):
    counts = {0: 6, 1: 2}
    labels_df = make_df(spark, "label int", [(0,), (1,)])
    weights_df = labels_df.select(
        "label", balanced_weight("label", counts), positive_weight("label", counts)
    )
    assert collect_sorted_tuples(weights_df) == [(0, 2 / 3, 1.0), (1, 2.0, 3.0)]


def test_scaler_uses_population_stddev_of_training_rows(spark):
    df = make_df(
        spark,
        "x int, constant double, unknown double",
        [(1, 7, None), (3, 7, None), (5, 9, 4), (None, 7, 4)],
    )
    scaled = Scaler.fit(df.where("x < 5"), df.columns).scaled()
    assert column(df.select(scaled.alias("z")), "z") == [
        [-1, 0, 0],
        [1, 0, 0],
        [3, 2, 0],
        [0, 0, 0],
    ]


def test_scale_features_fits_on_train_split_and_saves_scaler(spark, data_dir, tmp_path):
    features = jobs.scale_features(spark, data_dir, str(tmp_path)).rows.toPandas()
    train = features[features.split == "train"].groupby("feature").value
    expected = (
        features.value - features.feature.map(train.mean())
    ) / features.feature.map(train.std(ddof=0).replace(0, 1))
    np.testing.assert_allclose(features.scaled, expected.fillna(0), atol=1e-9)
    assert jobs.load_scaler(spark, str(tmp_path)).means == pytest.approx(
        train.mean()[MODEL_FEATURES].tolist()
    )


def test_logistic_objective_matches_newtons_method(spark, data_dir):
    inputs_df = models.select_model_inputs(jobs.read_accounts(spark, data_dir))
    fitted = models.fit_logistic_coefficients(inputs_df).toPandas()

    labelled = inputs_df.where("label IS NOT NULL").toPandas()
    values = labelled[MODEL_FEATURES].astype(float)
    labels = labelled.label.to_numpy()
    stddevs = values.std(ddof=0).where(values.nunique() > 1, 1)
    x = np.c_[((values - values.mean()) / stddevs).fillna(0), np.ones(len(labelled))]
    weights = 0.1 * len(labels) / (2 * np.bincount(labels)[labels])
    penalty_mask = np.r_[np.ones(30), 0]

    def objective(beta):
        return penalty_mask @ beta**2 / 2 + weights @ np.logaddexp(
            0, (1 - 2 * labels) * (x @ beta)
        )

    newton_beta = np.zeros(31)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ newton_beta))
        hessian = x.T * (weights * p * (1 - p)) @ x + np.diag(penalty_mask)
        newton_beta -= np.linalg.solve(
            hessian, x.T @ (weights * (p - labels)) + penalty_mask * newton_beta
        )

    assert fitted.feature.tolist() == [*MODEL_FEATURES, "intercept"]
    assert fitted.objective[0] == pytest.approx(
        objective(fitted.coefficient.to_numpy()), rel=1e-10
    )
    assert fitted.objective[0] == pytest.approx(objective(newton_beta), rel=1e-8)


def test_constant_feature_gets_zero_coefficient_without_refitting_pca(
    spark, data_dir, monkeypatch
):
    pca_fit_spy = Mock(side_effect=models.PCA.fit)
    monkeypatch.setattr(models.PCA, "fit", lambda *args: pca_fit_spy(*args))
    inputs_df = models.select_model_inputs(
        jobs.read_accounts(spark, data_dir)
    ).withColumn(MODEL_FEATURES[0], lit(0.3))
    first_row = models.fit_logistic_coefficients(inputs_df).first()
    assert (first_row.feature, first_row.coefficient) == (
        MODEL_FEATURES[0],
        pytest.approx(0, abs=1e-9),
    )
    assert pca_fit_spy.call_count == 1


def test_all_models_outperform_latest_status_baseline(spark, data_dir, tmp_path):
    study = jobs.study_models(spark, data_dir, str(tmp_path), settings=SMALL_SETTINGS)
    statuses_df = jobs.read_accounts(spark, data_dir).selectExpr(
        "id", "coalesce(pay_sep, 0) AS status"
    )
    scores = (
        StoredTable(spark, f"{tmp_path}/test_scores")
        .read()
        .join(statuses_df, "id")
        .toPandas()
    )
    comparison = study.rows.collect()
    assert {row.model for row in comparison} == {"logistic", "forest", "boosted"}
    for row in comparison:
        model_scores = scores[scores.model == row.model]
        assert (row.n_train, row.n_test) == (
            study.report["train"]["rows"],
            len(model_scores),
        )
        assert row.roc_auc == pytest.approx(
            reference_roc_auc(model_scores.label, model_scores.score)
        )
        assert (
            row.roc_auc
            > reference_roc_auc(model_scores.label, model_scores.status) + 0.05
        )
    assert jobs.evaluate_models(spark, str(tmp_path)).rows.count() == 12

    diagnostics = jobs.diagnose_models(
        spark, "not read again", str(tmp_path), CostModel(1000, 0.5, 7)
    )
    metric_rows = diagnostics.rows.collect()
    assert (
        diagnostics.report["reused_scores"]
        and len({row[:3] for row in metric_rows})
        == len(metric_rows)
        == len(scores) + 3 * 85
    )
    by_model = {
        model: (group.score.to_numpy(), group.label.to_numpy() == 1)
        for model, group in scores.groupby("model")
    }
    for row in metric_rows:
        assert row[3:] == pytest.approx(
            expected_threshold_metrics(row.line, row.point, *by_model[row.model])
        )


def expected_threshold_metrics(line, point, scores, defaulted):
    def compute_precision_recall_f1(predicted, actual):
        true_positives = (predicted & actual).sum()
        n_predicted = predicted.sum()
        n_actual = actual.sum()
        return np.array(
            [
                true_positives / max(n_predicted, 1),
                true_positives / n_actual,
                2 * true_positives / (n_predicted + n_actual),
            ]
        )

    threshold = np.sort(scores)[-point] if line == "curve" else point / 100
    flagged = scores >= threshold
    n = len(scores)
    n_positive = defaulted.sum()
    tn, fn, fp, tp = np.bincount(2 * flagged + defaulted, minlength=4)
    weight_and_support = {
        "No Default": (0, n - n_positive),
        "macro avg": (0.5, n),
        "weighted avg": (n_positive / n, n),
    }
    weight, support = weight_and_support.get(line, (1, n_positive))
    metrics = weight * compute_precision_recall_f1(flagged, defaulted) + (
        1 - weight
    ) * compute_precision_recall_f1(~flagged, ~defaulted)
    cost = 500 * fn + 7 * flagged.sum()
    rates = fp / (fp + tn), (tp + tn) / n
    return (
        threshold,
        n,
        n_positive,
        tp,
        fp,
        fn,
        tn,
        *metrics,
        support,
        *rates,
        cost,
        500 * n_positive - cost,
    )


def test_seeded_forest_is_reproducible_across_core_counts(
    spark, data_dir, tmp_path, monkeypatch
):
    def train_and_predict(n_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        return column(
            jobs.train_model(spark, data_dir, str(tmp_path), "forest", settings).rows,
            "probability",
            "id",
        )

    settings = models.ModelSettings(forest_trees=4, forest_depth=3)
    assert train_and_predict(1) == pytest.approx(train_and_predict(5), abs=1e-9)
    assert (
        models.DefaultModel.load(
            jobs.get_model_output(spark, str(tmp_path), "forest")
        ).settings
        == settings
    )


@pytest.mark.parametrize("kind", models.MODEL_TYPES)
def test_newly_fitted_model_scores_in_session_with_observation(spark, data_dir, kind):
    session = spark.newSession()
    observation = Observation()
    session.range(3).observe(observation, count(lit(1)).alias("n")).collect()
    assert observation.get == {"n": 3}
    split = models.split_accounts(
        models.select_model_inputs(jobs.read_accounts(session, data_dir))
    )
    model = models.TrainingSet.of(split).fit(
        kind, models.ModelSettings(forest_trees=3, boosted_trees=2, boosted_depth=3)
    )
    predictions = models.predict_defaults(model, split).toPandas()
    assert predictions.predicted.tolist() == (predictions.probability >= 0.5).tolist()
    assert reference_roc_auc(predictions.label, predictions.probability) > 0.75


@pytest.mark.parametrize("kind", models.MODEL_TYPES)
@pytest.mark.parametrize("n_rows", [10, 10**10])
def test_training_partition_count_is_independent_of_row_count(
    spark, data_dir, monkeypatch, kind, n_rows
):
    monkeypatch.setattr(
        models.TrainingSet,
        f"_fit_{kind}",
        lambda self, df, settings: df.rdd.getNumPartitions(),
    )
    training_set = models.TrainingSet(
        models.select_model_inputs(jobs.read_accounts(spark, data_dir)),
        {0: n_rows, 1: n_rows},
    )
    assert (
        training_set.fit(kind, models.ModelSettings(training_tasks=5)).classifier == 5
    )


def test_rejects_trees_too_deep_to_explain_before_reading_input(spark):
    with pytest.raises(ValueError, match="cannot be explained"):
        jobs.train_model(
            spark,
            "no input",
            "no output",
            settings=models.ModelSettings(boosted_depth=9),
        )


@pytest.mark.parametrize("kind", models.MODEL_TYPES)
def test_model_is_independent_of_test_rows_and_partitioning(spark, data_dir, kind):
    split = models.split_accounts(
        models.select_model_inputs(jobs.read_accounts(spark, data_dir))
    )
    perturbed_df = split.rows.withColumn(
        "age", expr("if(split = 'test', 999, age)")
    ).repartition(3)
    perturbed_split = models.Split(perturbed_df, split.train_counts, split.test_counts)
    settings = models.ModelSettings(
        forest_trees=2, forest_depth=2, boosted_trees=2, boosted_depth=2
    )
    baseline_df, actual_df = (
        models.predict_defaults(
            models.TrainingSet.of(variant).fit(kind, settings), split
        )
        for variant in (split, perturbed_split)
    )
    assert column(baseline_df, "probability", "id") == pytest.approx(
        column(actual_df, "probability", "id"), abs=1e-4
    )


def test_rescoring_uses_saved_model_and_upserts_by_id(
    spark, data_dir, trained, tmp_path
):
    output_dir, original_scores = trained
    scores = (
        jobs.score_accounts(spark, data_dir, output_dir).rows.toPandas().set_index("id")
    )
    assert len(scores) == 1501 and scores.label.isna().any()
    assert (
        scores.probability[original_scores.index].tolist()
        == original_scores.probability.tolist()
    )
    assert scores.flagged.equals(scores.probability >= 0.35)

    safest_id = scores.probability.idxmin()
    riskiest_id = scores.probability.idxmax()
    updated_account = (
        int(safest_id),
        *list(make_synthetic_accounts(1500))[riskiest_id][1:],
    )
    updated_scores = jobs.score_accounts(
        spark,
        write_source_table(tmp_path, "card_accounts", [updated_account]),
        output_dir,
    ).rows.toPandas()
    assert updated_scores.set_index(
        "id"
    ).probability.to_dict() == scores.probability.to_dict() | {
        safest_id: scores.probability.max()
    }


def test_explanations_match_model_predictions(spark, trained):
    output_dir, predictions = trained
    held_out = predictions[predictions.split == "test"].sort_index()
    explainer = jobs.load_explainer(spark, output_dir)

    stages = collect_sorted_tuples(explainer.staged_auc(every=4))
    assert [stage[0] for stage in stages] == [1, 5, 7]
    assert stages[-1] == pytest.approx(
        (7, len(held_out), reference_roc_auc(held_out.label, held_out.probability))
    )

    attributions_by_id = explainer.attributions().toPandas().groupby("id")
    log_odds = np.log(held_out.probability / (1 - held_out.probability))
    np.testing.assert_allclose(attributions_by_id.margin.first(), log_odds, atol=1e-9)
    np.testing.assert_allclose(
        attributions_by_id.contribution.sum() + attributions_by_id.base_value.first(),
        log_odds,
        atol=1e-9,
    )

    riskiest = explainer.riskiest_account().toPandas()
    assert riskiest.feature.tolist() == MODEL_FEATURES and set(riskiest.id) == {
        held_out.probability.idxmax()
    }
    assert riskiest.probability[0] == pytest.approx(held_out.probability.max())
    assert riskiest.contribution.sum() + riskiest.base_value[0] == pytest.approx(
        log_odds.max()
    )


def test_feature_importance_reflects_synthetic_signal(spark, trained):
    ranking = sorted(jobs.explain_model(spark, trained[0]).rows.collect())
    assert [row.place for row in ranking] == list(range(1, 21))
    assert "pay_sep" in {row.feature for row in ranking[:3]}
    assert all(row.importance == 0 for row in ranking if row.feature == "sex")


def test_explanation_queries_reuse_model_until_accounts_change(
    spark, tmp_path, monkeypatch
):
    train_spy = Mock(
        side_effect=partial(
            jobs.train_model,
            settings=models.ModelSettings(boosted_trees=2, boosted_depth=2),
        )
    )
    monkeypatch.setattr(jobs, "train_model", train_spy)
    data_dir = write_source_table(
        tmp_path, "card_accounts", make_synthetic_accounts(100)
    )
    scores = (
        queries.boosted_default_scores(spark, data_dir)
        .toPandas()
        .query("split == 'test'")
    )
    assert queries.explain_top_risk(
        spark, data_dir
    ).first().probability == pytest.approx(scores.probability.max())
    assert train_spy.call_count == 1

    write_source_table(tmp_path, "card_accounts", make_synthetic_accounts(120))
    assert queries.rescore_accounts(spark, data_dir).count() == 121
    assert train_spy.call_count == 2
