"""Credit jobs that read raw accounts from ``data_dir`` and write tables and models to ``output_dir``."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.operators import evaluation
from ledgerloom.operators.attribution import MAX_DEPTH
from ledgerloom.operators.calibration import Calibration, compute_calibration_curve
from ledgerloom.operators.scaling import Scaler, explode_features
from ledgerloom.operators.significance import compare_auc_to_champion
from ledgerloom.operators.splitting import Split, with_validation
from ledgerloom.plans.credit.accounts import (
    OUTCOME_NAMES,
    clean_accounts,
    rename_account_columns,
)
from ledgerloom.plans.credit.cross_validation import (
    compute_fold_metrics,
    compute_out_of_fold_scores,
)
from ledgerloom.plans.credit.explanation import (
    BoostedExplainer,
    importance,
    compute_permutation_importance,
    compute_partial_dependence,
)
from ledgerloom.plans.credit.features import MODEL_FEATURES
from ledgerloom.plans.credit.losses import (
    compute_expected_losses,
    aggregate_losses_by_grade,
)
from ledgerloom.plans.credit.models import (
    MODEL_TYPES,
    DefaultModel,
    ModelSettings,
    TrainingSet,
    load_test_accounts,
    select_model_inputs,
    predict_defaults,
    load_split,
    split_accounts,
)
from ledgerloom.plans.credit.monitoring import (
    compute_drift,
    compute_flag_rates_by_group,
)
from ledgerloom.plans.credit.points import ScorecardSettings, PointsCard
from ledgerloom.plans.credit.reasons import compute_reason_codes
from ledgerloom.plans.credit.selection import (
    ParamGrid,
    select_default_model,
    fit_concurrently,
)
from ledgerloom.plans.results import JobResult, compute_metrics, finish_job
from ledgerloom.sources.store import VersionedOutput, StoredTable
from ledgerloom.sources.tables import read_table, spread
from ledgerloom.sources.workspace import checkpoint

# Cost model and portfolio size used to optimise thresholds, and the minimum score that flags an account for review.
BOOK_COSTS = evaluation.CostModel(
    loan=150_000, loss_given_default=0.45, intervention=600
)
BOOK_SIZE = 30_000
REVIEW_THRESHOLD = 0.35

# Output names for the selected model and the calibrated model, regardless of model type.
CHOSEN = "chosen"
CALIBRATED = "calibrated"


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw accounts."""
    return clean_accounts(
        rename_account_columns(read_table(spark, data_dir, "card_accounts"))
    )


def get_model_output(
    spark: SparkSession, output_dir: str, kind: str
) -> VersionedOutput:
    """Return the versioned output for ``kind``, which is a model type, ``CHOSEN`` or ``CALIBRATED``."""
    return VersionedOutput(spark, f"{output_dir}/models/{kind}")


def load_accounts(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Ingest the raw accounts with readable column names, unless already ingested, and write the cleaned table."""
    raw_df = StoredTable(spark, f"{output_dir}/accounts_raw").read_or_build(
        lambda: rename_account_columns(read_table(spark, data_dir, "card_accounts"))
    )
    clean_table = StoredTable(spark, f"{output_dir}/accounts_clean")
    clean_table.replace(clean_accounts(raw_df))
    label_stats = compute_metrics(
        clean_table.read(),
        n_accounts="count(1)",
        share_default="avg(int(label <=> 1))",
        share_no_default="avg(int(label <=> 0))",
        share_unlabelled="avg(int((label IN (0, 1)) IS NOT TRUE))",
    )
    return finish_job("load accounts", clean_table.read(), **label_stats)


def scale_features(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Fit the scaler on the training set, save it for reuse, and return the z-scores of every feature."""
    split = split_accounts(select_model_inputs(read_accounts(spark, data_dir)))
    scaler = Scaler.fit(split.rows.filter("split = 'train'"), MODEL_FEATURES)
    scaler_output = VersionedOutput(spark, f"{output_dir}/scaling")
    scaler_output.commit(scaler_output.last_commit(), scaler=asdict(scaler))
    scaled_df = split.rows.select(
        "id", "split", explode_features(MODEL_FEATURES, scaled=scaler.scaled())
    )
    return finish_job("scale features", scaled_df, **_summarise_split(split))


def load_scaler(spark: SparkSession, output_dir: str) -> Scaler:
    """Load the latest scaler saved by ``scale_features``."""
    return Scaler(**VersionedOutput(spark, f"{output_dir}/scaling").current()["scaler"])


def train_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    kind: str = "boosted",
    settings: ModelSettings = ModelSettings(),
    explainable: bool = True,
) -> JobResult:
    """Train a credit default model, save it with its scaler and return predictions for all labelled accounts.

    If ``explainable`` is true, boosted trees too deep for feature attribution are rejected before training starts.
    """
    if explainable and kind == "boosted" and settings.boosted_depth > MAX_DEPTH:
        raise ValueError(
            f"trees deeper than {MAX_DEPTH} cannot be explained; turn explainable off to train them"
        )
    split = split_accounts(
        select_model_inputs(read_accounts(spark, data_dir)), settings.seed
    )
    model = TrainingSet.of(split).fit(kind, settings)
    model.save(get_model_output(spark, output_dir, kind), split)
    return finish_job(
        "train model", predict_defaults(model, split), **_summarise_split(split)
    )


def boost_until_flat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    least_gain: float = 0.0,
    settings: ModelSettings = ModelSettings(),
) -> JobResult:
    """Train and save the boosted model with early stopping, then score every labelled account.

    20% of the training rows form the validation set for early stopping; the test set is only used for reporting.
    """
    split = split_accounts(
        select_model_inputs(read_accounts(spark, data_dir)), settings.seed
    )
    split = with_validation(split, "label", "id", seed=settings.seed)
    model = TrainingSet.of(split).boost_while_improving(
        split.rows.filter("split = 'validation'"), settings, least_gain
    )
    model.save(get_model_output(spark, output_dir, "boosted"), split)
    scores_df = checkpoint(
        predict_defaults(model, split).withColumn(
            "n_trees", lit(model.settings.boosted_trees)
        )
    )
    metrics_df = evaluation.compute_ranking_metrics(
        scores_df.selectExpr("split AS model", "label", "probability AS score")
    )
    auc_by_split = dict(metrics_df.select("model", "roc_auc").collect())
    return finish_job(
        "boost until flat",
        scores_df,
        n_trees=model.settings.boosted_trees,
        roc_auc=auc_by_split,
    )


def score_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    kind: str = "boosted",
    threshold: float = REVIEW_THRESHOLD,
) -> JobResult:
    """Score the input accounts with the saved model and upsert them into the scores table by ``id``."""
    model = DefaultModel.load(get_model_output(spark, output_dir, kind))
    accounts_df = checkpoint(read_accounts(spark, data_dir))
    flagged = (col("probability") >= threshold).alias("flagged")
    scores_df = model.score(select_model_inputs(spread(accounts_df))).select(
        "id", "label", "probability", flagged
    )

    scores_table = StoredTable(spark, f"{output_dir}/account_scores")
    if scores_table.exists():
        scores_df = scores_df.unionByName(
            scores_table.read().join(accounts_df, "id", "left_anti")
        )
    scores_table.replace(scores_df)
    counts = compute_metrics(
        scores_table.read(), n_accounts="count(1)", n_flagged="count_if(flagged)"
    )
    return finish_job("score accounts", scores_table.read(), **counts)


def calibrate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    kind: str = "logistic",
    settings: ModelSettings = ModelSettings(),
) -> JobResult:
    """Train a credit default model, calibrate it on the validation set, and save it with its calibration.

    Returns each labelled account's raw ``score`` and calibrated ``probability``, and writes test set calibration curves
    for both. ``score_accounts`` uses this model with ``kind="calibrated"``, and ``forecast_losses`` requires it.
    """
    split = split_accounts(
        select_model_inputs(read_accounts(spark, data_dir)), settings.seed
    )
    split = with_validation(split, "label", "id", seed=settings.seed)
    model = TrainingSet.of(split).fit(kind, settings)
    raw_scores_df = checkpoint(
        predict_defaults(model, split).selectExpr(
            "id", "label", "split", "probability AS score"
        )
    )
    calibration = Calibration.fit(raw_scores_df.filter("split = 'validation'"))
    scores_df = raw_scores_df.withColumn("probability", calibration.applied("score"))

    unpivot_expr = "stack(2, 'raw', score, 'calibrated', probability) AS (model, score)"
    curves_table = StoredTable(spark, f"{output_dir}/test_reliability")
    curves_table.replace(
        compute_calibration_curve(
            scores_df.filter("split = 'test'").selectExpr("label", unpivot_expr)
        )
    )
    replace(model, calibration=calibration).save(
        get_model_output(spark, output_dir, CALIBRATED), split
    )
    errors = dict(curves_table.read().select("model", "calibration_error").collect())
    return finish_job(
        "calibrate model",
        scores_df,
        **asdict(calibration),
        calibration_error=errors,
        table=curves_table.path,
    )


def forecast_losses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    loss_given_default: float = BOOK_COSTS.loss_given_default,
) -> JobResult:
    """Write each account's risk grade and expected loss using the calibrated model, and return totals by grade."""
    model = DefaultModel.load(get_model_output(spark, output_dir, CALIBRATED))
    losses_table = StoredTable(spark, f"{output_dir}/expected_losses")
    losses_table.replace(
        compute_expected_losses(
            model, read_accounts(spark, data_dir), loss_given_default
        )
    )
    totals = compute_metrics(
        losses_table.read(),
        exposure="sum(exposure)",
        expected_loss="sum(expected_loss)",
    )
    return finish_job(
        "forecast losses",
        aggregate_losses_by_grade(losses_table.read()),
        **totals,
        table=losses_table.path,
    )


def give_reasons(
    spark: SparkSession, data_dir: str, output_dir: str, n_reasons: int = 3
) -> JobResult:
    """Write each account's top risk-increasing reason codes using the saved logistic model."""
    model = DefaultModel.load(get_model_output(spark, output_dir, "logistic"))
    reasons_table = StoredTable(spark, f"{output_dir}/account_reasons")
    reasons_table.replace(
        compute_reason_codes(
            model, select_model_inputs(read_accounts(spark, data_dir)), n_reasons
        )
    )
    return finish_job(
        "give reasons", reasons_table.read(), ("id", "place"), table=reasons_table.path
    )


def rank_features(
    spark: SparkSession, output_dir: str, kind: str = "forest", n_shuffles: int = 3
) -> JobResult:
    """Write each feature's permutation importance (drop in test ROC AUC) for a saved model of any type."""
    model_output = get_model_output(spark, output_dir, kind)
    importance_table = StoredTable(spark, f"{output_dir}/feature_reliance/{kind}")
    importance_table.replace(
        compute_permutation_importance(
            DefaultModel.load(model_output),
            load_test_accounts(model_output),
            n_shuffles,
        )
    )
    return finish_job(
        "rank features", importance_table.read(), table=importance_table.path
    )


def trace_features(
    spark: SparkSession, output_dir: str, kind: str = "forest", n_bins: int = 10
) -> JobResult:
    """Write each feature's partial dependence curve for a saved model, computed on its test set."""
    model_output = get_model_output(spark, output_dir, kind)
    curves_table = StoredTable(spark, f"{output_dir}/feature_responses/{kind}")
    curves_table.replace(
        compute_partial_dependence(
            DefaultModel.load(model_output), load_test_accounts(model_output), n_bins
        )
    )
    return finish_job("trace features", curves_table.read(), table=curves_table.path)


def monitor_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    kind: str = "boosted",
    unlabelled_only: bool = False,
) -> JobResult:
    """Write the feature and score drift between a saved model's original split and the input accounts.

    ``unlabelled_only`` restricts the input to accounts with no known outcome. The report lists what has drifted.
    """
    model_output = get_model_output(spark, output_dir, kind)
    accounts_df = select_model_inputs(read_accounts(spark, data_dir))
    if unlabelled_only:
        accounts_df = accounts_df.filter("(label IN (0, 1)) IS NOT TRUE")
    drift_table = StoredTable(spark, f"{output_dir}/drift/{kind}")
    drift_table.replace(
        compute_drift(
            DefaultModel.load(model_output), load_split(model_output), accounts_df
        )
    )
    drifted_features = dict(
        sorted(
            drift_table.read()
            .filter("shift != 'none'")
            .select("feature", "shift")
            .collect()
        )
    )
    return finish_job(
        "monitor model",
        drift_table.read(),
        shifted=drifted_features,
        table=drift_table.path,
    )


def audit_flags(
    spark: SparkSession,
    output_dir: str,
    kind: str = "boosted",
    threshold: float = REVIEW_THRESHOLD,
) -> JobResult:
    """Write a saved model's test set flag rates by sex, education, marital status and age."""
    model_output = get_model_output(spark, output_dir, kind)
    model = DefaultModel.load(model_output)
    test_df = load_test_accounts(model_output)
    scored_df = model.score(spread(test_df)).withColumns(
        {"model": lit(kind), "score": col("probability")}
    )
    rates_table = StoredTable(spark, f"{output_dir}/flag_rates/{kind}")
    rates_table.replace(compute_flag_rates_by_group(scored_df, test_df, threshold))
    return finish_job(
        "audit flags", rates_table.read(), threshold=threshold, table=rates_table.path
    )


def get_scorecard_output(spark: SparkSession, output_dir: str) -> VersionedOutput:
    """Return the versioned output where ``train_points_card`` saves the scorecard."""
    return VersionedOutput(spark, f"{output_dir}/points_card")


def train_points_card(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: ScorecardSettings = ScorecardSettings(),
) -> JobResult:
    """Fit a scorecard on the training set, save it and write its integer points per feature and bin.

    Uses the same split as the other models, so the reported test ROC AUC is comparable with theirs.
    """
    split = split_accounts(select_model_inputs(read_accounts(spark, data_dir)))
    train_df = split.rows.filter("split = 'train'")
    scorecard = PointsCard.fit(train_df, settings)
    scorecard_table = StoredTable(spark, f"{output_dir}/points_card_lines")
    scorecard_table.replace(scorecard.lines(train_df))
    scorecard.save(get_scorecard_output(spark, output_dir))
    test_scores_df = scorecard.score(split.rows.filter("split = 'test'"))
    metrics_df = evaluation.compute_ranking_metrics(
        test_scores_df.selectExpr("'card' AS model", "label", "probability AS score")
    )
    summary = compute_metrics(metrics_df, test_roc_auc="max(roc_auc)")
    return finish_job(
        "train points card",
        scorecard_table.read(),
        n_features=len(scorecard.points),
        **summary,
        table=scorecard_table.path,
    )


def award_points(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Apply the saved scorecard and write each account's points and implied probability of default."""
    scorecard = PointsCard.load(get_scorecard_output(spark, output_dir))
    accounts_df = select_model_inputs(read_accounts(spark, data_dir))
    points_table = StoredTable(spark, f"{output_dir}/account_points")
    points_table.replace(
        scorecard.score(accounts_df).select("id", "label", "points", "probability")
    )
    summary = compute_metrics(
        points_table.read(), n_accounts="count(1)", mean_points="avg(points)"
    )
    return finish_job(
        "award points", points_table.read(), **summary, table=points_table.path
    )


def load_explainer(spark: SparkSession, output_dir: str) -> BoostedExplainer:
    """Return an explainer for the saved boosted model."""
    return BoostedExplainer(get_model_output(spark, output_dir, "boosted"))


def explain_model(spark: SparkSession, output_dir: str) -> JobResult:
    """Write the saved boosted model's feature attributions on the test set, and rank the features by importance."""
    attributions_table = StoredTable(spark, f"{output_dir}/attributions")
    attributions_table.replace(load_explainer(spark, output_dir).attributions())
    return finish_job(
        "explain model",
        importance(attributions_table.read()),
        table=attributions_table.path,
    )


def study_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    kinds: Sequence[str] = tuple(MODEL_TYPES),
    settings: ModelSettings = ModelSettings(),
) -> JobResult:
    """Train the models on the same split, write their test scores and compare their test performance."""
    split = split_accounts(
        select_model_inputs(read_accounts(spark, data_dir)), settings.seed
    )
    training_set = TrainingSet.of(split)
    test_df = split.rows.filter("split = 'test'")

    def fit_and_score(kind: str) -> DataFrame:
        scored_df = training_set.fit(kind, settings).score(test_df)
        return checkpoint(
            scored_df.selectExpr(
                f"'{kind}' AS model", "id", "label", "probability AS score"
            )
        )

    scores_table = StoredTable(spark, f"{output_dir}/test_scores")
    scores_table.replace(
        reduce(
            DataFrame.union,
            fit_concurrently(spark, [partial(fit_and_score, kind) for kind in kinds]),
        )
    )

    thresholds_df = evaluation.find_best_thresholds(
        scores_table.read(), BOOK_COSTS, BOOK_SIZE
    )
    comparison_df = evaluation.compute_ranking_metrics(scores_table.read()).join(
        thresholds_df, "model"
    )
    n_train_expr = f"{sum(split.train_counts.values())}L AS n_train"
    columns = [
        "model",
        n_train_expr,
        "n AS n_test",
        "roc_auc",
        "pr_auc",
        "gini",
        "threshold",
        "net_savings",
    ]
    return finish_job(
        "study models", comparison_df.selectExpr(*columns), **_summarise_split(split)
    )


def select_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    grid: ParamGrid = ParamGrid(),
    settings: ModelSettings = ModelSettings(),
) -> JobResult:
    """Tune the boosted model, select the best of the three models on the validation set and save it for scoring.

    20% of the training rows are held out for validation. The job writes every tuning trial and all three models'
    scores; ``score_accounts`` uses the selected model with ``kind="chosen"``. The model is committed last, so an
    interrupted run leaves the previous one in use.
    """
    split = split_accounts(
        select_model_inputs(read_accounts(spark, data_dir)), settings.seed
    )
    split = with_validation(split, "label", "id", seed=settings.seed)
    selection = select_default_model(split, grid, settings)
    trials_table, scores_table = (
        StoredTable(spark, f"{output_dir}/selection_{name}")
        for name in ("trials", "scores")
    )
    trials_table.replace(selection.trials)
    scores_table.replace(selection.scores)
    selection.chosen.save(get_model_output(spark, output_dir, CHOSEN), split)
    summary = {
        "chosen": selection.chosen.kind,
        "roc_auc": selection.areas,
        "trials": trials_table.path,
    }
    return finish_job(
        "select model",
        scores_table.read(),
        ("model", "id"),
        **summary,
        **_summarise_split(split),
    )


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    kinds: Sequence[str] = ("logistic", "forest"),
    n_folds: int = 5,
    settings: ModelSettings = ModelSettings(),
) -> JobResult:
    """Write out-of-fold scores for every labelled account, and compare the models on each fold.

    Boosted trees are only trained if listed in ``kinds``, since each fit takes minutes.
    """
    scores_table = StoredTable(spark, f"{output_dir}/fold_scores")
    scores_table.replace(
        compute_out_of_fold_scores(
            select_model_inputs(read_accounts(spark, data_dir)),
            kinds,
            n_folds,
            settings,
        )
    )
    metrics_table = StoredTable(spark, f"{output_dir}/fold_metrics")
    metrics_table.replace(compute_fold_metrics(scores_table.read()))
    auc_by_model = dict(metrics_table.read().select("model", "mean_roc_auc").collect())
    return finish_job(
        "cross validate",
        metrics_table.read(),
        mean_roc_auc=auc_by_model,
        scores=scores_table.path,
        table=metrics_table.path,
    )


def evaluate_models(
    spark: SparkSession, output_dir: str, threshold: float = 0.5
) -> JobResult:
    """Write ROC/PR curves, cost sweeps and classification reports from the latest ``study_models`` test scores."""
    scores_df = StoredTable(spark, f"{output_dir}/test_scores").read()
    StoredTable(spark, f"{output_dir}/test_curves").replace(
        evaluation.compute_roc_pr_curves(scores_df)
    )
    StoredTable(spark, f"{output_dir}/test_cost_sweep").replace(
        evaluation.cost_sweep(scores_df, BOOK_COSTS)
    )
    report_table = StoredTable(spark, f"{output_dir}/test_classes")
    report_table.replace(
        evaluation.classification_report(scores_df, *OUTCOME_NAMES, threshold)
    )
    return finish_job("evaluate models", report_table.read(), threshold=threshold)


def compare_models(
    spark: SparkSession,
    output_dir: str,
    champion: str | None = None,
    confidence: float = 0.95,
) -> JobResult:
    """Write whether each model's ROC AUC differs significantly from the champion's on the latest test scores.

    ``champion`` names the baseline, such as the production model, and defaults to the best from ``study_models``.
    """
    scores_df = StoredTable(spark, f"{output_dir}/test_scores").read()
    if champion and scores_df.filter(col("model") == champion).isEmpty():
        raise ValueError(f"the last study has no model {champion!r}")
    comparison_table = StoredTable(spark, f"{output_dir}/test_comparison")
    comparison_table.replace(compare_auc_to_champion(scores_df, champion, confidence))
    summary = compute_metrics(
        comparison_table.read(),
        champion="min(champion)",
        n_better="count_if(significant AND difference > 0)",
    )
    return finish_job(
        "compare models",
        comparison_table.read(),
        **summary,
        table=comparison_table.path,
    )


def diagnose_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    costs: evaluation.CostModel = BOOK_COSTS,
    settings: ModelSettings = ModelSettings(),
) -> JobResult:
    """Write the models' test set curves, cost sweeps and classification reports to a single table.

    Reuses the latest test scores in ``output_dir``, running ``study_models`` first if there are none.
    """
    scores_table = StoredTable(spark, f"{output_dir}/test_scores")
    reuse_scores = scores_table.exists()
    if not reuse_scores:
        study_models(spark, data_dir, output_dir, settings=settings)
    diagnostics_table = StoredTable(spark, f"{output_dir}/test_diagnostics")
    diagnostics_table.replace(
        evaluation.build_diagnostics(scores_table.read(), costs, *OUTCOME_NAMES)
    )
    return finish_job(
        "diagnose models",
        diagnostics_table.read(),
        reused_scores=reuse_scores,
        table=diagnostics_table.path,
    )


def _summarise_split(split: Split) -> dict:
    """Return the row count and default rate of the training and test sets."""
    summary = {}
    for split_name, counts in {
        "train": split.train_counts,
        "test": split.test_counts,
    }.items():
        n_rows = sum(counts.values())
        summary[split_name] = {
            "rows": n_rows,
            "default_rate": counts.get(1, 0) / n_rows if n_rows else None,
        }
    return summary
