"""Credit queries over the raw tables in ``data_dir``."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import evaluation
from ledgerloom.operators.binning import Bins, compute_weight_of_evidence
from ledgerloom.operators.calibration import compute_calibration_curve
from ledgerloom.operators.correlation import column_correlations
from ledgerloom.operators.profiling import describe_numbers, estimate_quartiles
from ledgerloom.operators.significance import compare_auc_to_champion
from ledgerloom.operators.splitting import balanced_weight, positive_weight
from ledgerloom.plans.credit import accounts, jobs, models
from ledgerloom.plans.credit.explanation import importance
from ledgerloom.plans.credit.features import with_features
from ledgerloom.plans.credit.monitoring import compute_flag_rates_by_group
from ledgerloom.sources.files import HadoopFolder
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.sources.workspace import checkpoint, new_scratch_path, get_shared_dir


def _read_bureau_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "bureau_scores")
    raw = read_table(spark, data_dir, "card_accounts")
    return accounts.join_scores_to_outcomes(scores, raw)


def _get_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Return this application's model directory, keyed by a fingerprint that changes with the accounts table."""
    source = HadoopFolder(spark, table_path(data_dir, "card_accounts"))
    return f"{get_shared_dir(spark)}/credit-{sha256(repr([source.uri, source.stamp()]).encode()).hexdigest()[:32]}"


def _get_or_train_boosted_dir(spark: SparkSession, data_dir: str) -> str:
    """Return the boosted model's directory, training only if it is missing so all explanations use the same model."""
    model_dir = _get_model_dir(spark, data_dir)
    if not jobs.get_model_output(spark, model_dir, "boosted").exists():
        jobs.train_model(spark, data_dir, model_dir)
    return model_dir


def _train_in_new_dir(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Train a model of the given kind in a new scratch directory and return the path."""
    model_dir = new_scratch_path(spark, "credit")
    jobs.train_model(spark, data_dir, model_dir, kind)
    return model_dir


def _train_and_predict(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    split = models.split_accounts(
        models.select_model_inputs(jobs.read_accounts(spark, data_dir))
    )
    return models.predict_defaults(models.TrainingSet.of(split).fit(kind), split)


def accounts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated accounts with readable column names and undocumented codes recoded."""
    return jobs.load_accounts(spark, data_dir, new_scratch_path(spark, "credit")).rows


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30 repayment, utilisation, payment-ratio, size and age features per account."""
    cleaned = jobs.read_accounts(spark, data_dir)
    return with_features(cleaned).drop(*cleaned.drop("id").columns)


def accounts_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cleaned column: missing values, mean, dispersion and exact quartiles."""
    cleaned = jobs.read_accounts(spark, data_dir).drop("id")
    return describe_numbers(cleaned, cleaned.columns)


def approx_account_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each raw column."""
    raw = read_table(spark, data_dir, "card_accounts").drop("id")
    return estimate_quartiles(raw, raw.columns)


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate overall and by payment status, education, marital status and number of late months."""
    return accounts.compute_default_rates(jobs.read_accounts(spark, data_dir))


def account_distributions_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms and medians of credit limit and age for defaulting and non-defaulting accounts."""
    return accounts.compute_distributions_by_outcome(
        jobs.read_accounts(spark, data_dir)
    )


def account_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the default label and nine account columns."""
    return column_correlations(
        jobs.read_accounts(spark, data_dir), accounts.CORRELATED_COLUMNS
    )


def score_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, average precision and Gini coefficient for each bureau model."""
    return evaluation.compute_ranking_metrics(_read_bureau_scores(spark, data_dir))


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and Gini coefficient for each bureau model without sorting."""
    return evaluation.estimate_auc(_read_bureau_scores(spark, data_dir))


def roc_and_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each bureau model."""
    return evaluation.compute_roc_pr_curves(_read_bureau_scores(spark, data_dir))


def classification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and per-class metrics for each bureau model at a threshold of 0.5."""
    return evaluation.classification_report(
        _read_bureau_scores(spark, data_dir), *accounts.OUTCOME_NAMES
    )


def threshold_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost and savings at every threshold for each bureau model."""
    return evaluation.cost_sweep(
        _read_bureau_scores(spark, data_dir), evaluation.CostModel()
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bureau model's most profitable threshold, with savings scaled to the full portfolio."""
    return evaluation.find_best_thresholds(
        _read_bureau_scores(spark, data_dir), jobs.BOOK_COSTS, jobs.BOOK_SIZE
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified 80/20 split of the labelled accounts, with class weights."""
    split = models.split_accounts(
        jobs.read_accounts(spark, data_dir).select("id", "label")
    )
    return split.rows.withColumns(
        {
            "balanced_weight": balanced_weight("label", split.train_counts),
            "boost_weight": positive_weight("label", split.train_counts),
        }
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 model features for each labelled account, standardised using training set statistics."""
    return jobs.scale_features(spark, data_dir, new_scratch_path(spark, "credit")).rows


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model on all labelled accounts and return its coefficients."""
    return models.fit_logistic_coefficients(
        models.select_model_inputs(jobs.read_accounts(spark, data_dir))
    )


def logistic_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model and score all labelled accounts."""
    return _train_and_predict(spark, data_dir, "logistic")


def forest_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and score all labelled accounts."""
    return _train_and_predict(spark, data_dir, "forest")


def boosted_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a boosted model, save it for the explanation queries and score all labelled accounts."""
    return jobs.train_model(spark, data_dir, _get_model_dir(spark, data_dir)).rows


def boosted_staged_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted model's held-out ROC AUC by number of trees."""
    return jobs.load_explainer(
        spark, _get_or_train_boosted_dir(spark, data_dir)
    ).staged_auc()


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each of the boosted model's held-out predictions into additive feature contributions."""
    return jobs.load_explainer(
        spark, _get_or_train_boosted_dir(spark, data_dir)
    ).attributions()


def global_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 features that contribute most to the boosted model's predictions."""
    return importance(feature_attributions(spark, data_dir))


def explain_top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the boosted model's prediction for the highest-risk held-out account."""
    return jobs.load_explainer(
        spark, _get_or_train_boosted_dir(spark, data_dir)
    ).riskiest_account()


def rescore_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full portfolio with the saved boosted model and return the review list."""
    return jobs.score_accounts(
        spark, data_dir, _get_or_train_boosted_dir(spark, data_dir)
    ).rows


def default_model_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three models and return their held-out metrics and most profitable thresholds."""
    return jobs.study_models(spark, data_dir, _get_model_dir(spark, data_dir)).rows


def default_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out ROC and PR curves, classification reports and cost sweeps for the study's three models."""
    return jobs.diagnose_models(spark, data_dir, _get_model_dir(spark, data_dir)).rows


def default_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled accounts with three models, tuning the boosted one, and flag the best on the validation set."""
    return jobs.select_model(spark, data_dir, new_scratch_path(spark, "credit")).rows


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin calibration curve, calibration error and Brier score for each bureau model."""
    return compute_calibration_curve(_read_bureau_scores(spark, data_dir))


def score_auc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bureau model's ROC AUC to the champion's on shared accounts, with a 95% confidence interval."""
    return compare_auc_to_champion(_read_bureau_scores(spark, data_dir))


def calibrated_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model and return each labelled account's score and calibrated probability."""
    return jobs.calibrate_model(spark, data_dir, new_scratch_path(spark, "credit")).rows


def expected_loss_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate a new model and report the portfolio's accounts, exposure and expected loss across six risk grades."""
    model_dir = new_scratch_path(spark, "credit")
    jobs.calibrate_model(spark, data_dir, model_dir)
    return jobs.forecast_losses(spark, data_dir, model_dir).rows


def logistic_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model and return the top three adverse reason codes per account."""
    return jobs.give_reasons(
        spark, data_dir, _train_in_new_dir(spark, data_dir, "logistic")
    ).rows


def forest_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and compute each feature's permutation importance as the drop in held-out ROC AUC."""
    return jobs.rank_features(spark, _train_in_new_dir(spark, data_dir, "forest")).rows


def unlabelled_account_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and score drift between unlabelled accounts and the logistic model's baseline accounts."""
    model_dir = _train_in_new_dir(spark, data_dir, "logistic")
    return jobs.monitor_model(
        spark, data_dir, model_dir, "logistic", unlabelled_only=True
    ).rows


def score_flag_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau model's true and false positive flag rates by sex, education, marital status and age."""
    return compute_flag_rates_by_group(
        _read_bureau_scores(spark, data_dir),
        read_table(spark, data_dir, "card_accounts"),
    )


def account_weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned column's information value, and its default rate and weight of evidence by decile."""
    labelled = checkpoint(accounts.filter_labelled(jobs.read_accounts(spark, data_dir)))
    return compute_weight_of_evidence(
        labelled, Bins.fit(labelled, labelled.drop("id", "label").columns)
    )


def logistic_points_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic scorecard and return its integer points per feature and bin."""
    return jobs.train_points_card(
        spark, data_dir, new_scratch_path(spark, "credit")
    ).rows


def account_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a scorecard and return each account's points and implied probability of default."""
    model_dir = new_scratch_path(spark, "credit")
    jobs.train_points_card(spark, data_dir, model_dir)
    return jobs.award_points(spark, data_dir, model_dir).rows


def forest_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and compute partial dependence on held-out data at each feature's deciles."""
    return jobs.trace_features(spark, _train_in_new_dir(spark, data_dir, "forest")).rows


def default_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold AUCs and ranks for the logistic and forest models, using five folds of all labelled accounts."""
    return jobs.cross_validate(spark, data_dir, new_scratch_path(spark, "credit")).rows


def boosted_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a boosted model with early stopping on the validation set and score all labelled accounts."""
    return jobs.boost_until_flat(
        spark, data_dir, new_scratch_path(spark, "credit")
    ).rows
