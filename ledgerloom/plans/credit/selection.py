"""Hyperparameter tuning and model selection on the validation set. The test set is used only for reporting."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    create_map,
    desc_nulls_last,
    explode,
    inline,
    lit,
    struct,
)

from ledgerloom.operators.attribution import with_staged_margins
from ledgerloom.operators.evaluation import compute_ranking_metrics
from ledgerloom.operators.splitting import Split
from ledgerloom.plans.credit.models import DefaultModel, ModelSettings, TrainingSet
from ledgerloom.sources.saved_models import SavedBooster
from ledgerloom.sources.tables import spread
from ledgerloom.sources.workspace import checkpoint


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameter grid for the boosted model: every combination of ``depths`` and ``rounds``."""

    depths: Sequence[int] = (1, 2, 3)
    rounds: Sequence[int] = (25, 50, 75, 100, 125, 150)

    def __post_init__(self):
        if min(self.depths, default=0) < 1 or min(self.rounds, default=0) < 1:
            raise ValueError(
                "give at least one depth and one number of rounds, all of them 1 or more"
            )


@dataclass(frozen=True)
class SelectionResult:
    """The ``chosen`` model, the boosted model's tuning ``trials``, and per-account ``scores`` from all three models.

    ``trials`` has ``depth``, ``rounds`` and ``validation_auc``. ``areas`` holds ROC AUC by model kind and split.
    """

    chosen: DefaultModel
    trials: DataFrame
    scores: DataFrame
    areas: dict[str, dict[str, float | None]]


def fit_concurrently(
    spark: SparkSession, fit_fns: Sequence[Callable], max_workers: int | None = None
) -> list:
    """Run fits in a thread pool. Each is a sequence of short Spark jobs, so overlapping them reduces idle time."""
    with ThreadPoolExecutor(max_workers or len(fit_fns)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn)) for fit_fn in fit_fns
        ]
    return [future.result() for future in futures]


class BoostingRun:
    """A single fit at one depth. It covers all ``rounds`` because its first n trees equal an n-round fit."""

    def __init__(
        self,
        training_set: TrainingSet,
        settings: ModelSettings,
        depth: int,
        rounds: Sequence[int],
    ):
        self.depth = depth
        self._rounds = sorted(set(rounds))
        self._model = training_set.fit(
            "boosted", replace(settings, boosted_depth=depth, boosted_trees=max(rounds))
        )
        self._saved = SavedBooster.of(
            training_set.vectors.sparkSession, self._model.classifier
        )

    def staged_scores(self, accounts: DataFrame) -> DataFrame:
        """Return each account's ``label`` and ``score`` per ``model``, a struct of ``depth`` and ``rounds``."""
        scaled = accounts.select("label", self._model.scaler.scaled().alias("scaled"))
        stages = inline(arrays_zip(lit(self._rounds), "margins")).alias(
            "rounds", "score"
        )
        scored = with_staged_margins(
            scaled, "scaled", self._saved.trees(), self._rounds
        ).select("label", stages)
        return scored.select(
            struct(lit(self.depth).alias("depth"), "rounds").alias("model"),
            "label",
            "score",
        )

    def after(self, n_rounds: int) -> DefaultModel:
        settings = replace(self._model.settings, boosted_trees=n_rounds)
        return replace(
            self._model,
            classifier=self._saved.first_rounds(n_rounds),
            settings=settings,
        )


def _evaluate_trials(
    runs: Sequence[BoostingRun], grid: ParamGrid, validation: DataFrame
) -> DataFrame:
    """Compute ROC AUC for each parameter combination; it is null if the validation set is missing a class."""
    metrics = compute_ranking_metrics(
        reduce(DataFrame.union, [run.staged_scores(validation) for run in runs])
    )
    trials = validation.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in {"depth": grid.depths, "rounds": grid.rounds}.items():
        trials = trials.withColumn(name, explode(lit(sorted(set(values)))))
    return checkpoint(
        trials.join(
            metrics.selectExpr("model.*", "roc_auc AS validation_auc"),
            trials.columns,
            "left",
        )
    )


def _score_accounts(model: DefaultModel, accounts: DataFrame) -> DataFrame:
    is_boosted = model.kind == "boosted"
    return model.score(accounts).select(
        lit(model.kind).alias("model"),
        *["id", "label", "split", "probability"],
        lit(model.settings.boosted_depth if is_boosted else None)
        .cast("int")
        .alias("depth"),
        lit(model.settings.boosted_trees if is_boosted else None)
        .cast("int")
        .alias("rounds"),
    )


def _compute_aucs(
    scores: DataFrame, kinds: Sequence[str]
) -> dict[str, dict[str, float | None]]:
    aucs = {kind: dict.fromkeys(("validation", "test")) for kind in sorted(kinds)}
    held_out = scores.filter("split != 'train'")
    by_split = held_out.select(
        struct("model", "split").alias("model"),
        "label",
        col("probability").alias("score"),
    )
    for (kind, split_name), auc in (
        compute_ranking_metrics(by_split).select("model", "roc_auc").collect()
    ):
        aucs[kind][split_name] = auc
    return aucs


def select_default_model(
    split: Split,
    grid: ParamGrid = ParamGrid(),
    settings: ModelSettings = ModelSettings(),
) -> SelectionResult:
    """Fit all models on the training set and select the best by ROC AUC on the split's validation set.

    Ties between hyperparameters go to the lowest depth, then the fewest rounds; ties between models go to the first
    by name. AUC is null when a split is missing a class, and null ranks last.
    """
    spark = split.rows.sparkSession
    training_set = TrainingSet.of(split)
    accounts = spread(split.rows)
    fit_fns = [
        partial(training_set.fit, kind, settings) for kind in ("logistic", "forest")
    ]
    fit_fns += [
        partial(BoostingRun, training_set, settings, depth, grid.rounds)
        for depth in sorted(set(grid.depths))
    ]
    logistic, forest, *runs = fit_concurrently(spark, fit_fns)

    trials = _evaluate_trials(runs, grid, accounts.filter("split = 'validation'"))
    best_trial = trials.orderBy(
        desc_nulls_last("validation_auc"), "depth", "rounds"
    ).first()
    boosted = next(run for run in runs if run.depth == best_trial.depth).after(
        best_trial.rounds
    )
    models = {model.kind: model for model in (logistic, forest, boosted)}

    scores = checkpoint(
        reduce(
            DataFrame.union,
            [_score_accounts(model, accounts) for model in models.values()],
        )
    )
    aucs = _compute_aucs(scores, list(models))
    best_kind = max(
        aucs,
        key=lambda kind: (
            aucs[kind]["validation"] is not None,
            aucs[kind]["validation"] or 0,
        ),
    )
    for split_name in ("validation", "test"):
        auc_by_kind = create_map(
            *(
                lit(value)
                for kind, split_aucs in aucs.items()
                for value in (kind, split_aucs[split_name])
            )
        )
        scores = scores.withColumn(
            f"{split_name}_auc", auc_by_kind[col("model")].cast("double")
        )
    return SelectionResult(
        models[best_kind],
        trials,
        scores.withColumn("chosen", col("model") == best_kind),
        aucs,
    )
