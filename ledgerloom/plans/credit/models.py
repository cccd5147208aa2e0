"""Train, apply, save and load the three credit default models."""

from dataclasses import asdict, dataclass, replace
from math import ceil
from threading import Lock

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, inline, lit

from ledgerloom.operators.attribution import MAX_DEPTH, with_staged_margins
from ledgerloom.operators.boosting import boost
from ledgerloom.operators.calibration import Calibration
from ledgerloom.operators.scaling import Scaler
from ledgerloom.operators.splitting import (
    Split,
    balanced_weight,
    balanced_weights,
    positive_weight,
    positive_weights,
    stratified_split,
)
from ledgerloom.operators.trees import grow_forest
from ledgerloom.operators.voting import with_forest_probability
from ledgerloom.plans.credit.accounts import filter_labelled
from ledgerloom.plans.credit.features import MODEL_FEATURES, with_features
from ledgerloom.sources.saved_models import (
    SavedBooster,
    build_gbt_model,
    build_forest_model,
    to_vectorized_forest,
    strip_training_summary,
)
from ledgerloom.sources.store import VersionedOutput
from ledgerloom.sources.tables import spread
from ledgerloom.sources.workspace import checkpoint

MODEL_TYPES = {
    "logistic": PipelineModel,
    "forest": RandomForestClassificationModel,
    "boosted": GBTClassificationModel,
}

ROWS_PER_TASK = 50_000
MIN_TASKS = 8
# Above this many training rows, trees are trained on binned blocks: MLlib's algorithm, but different random samples.
LARGE_BOOK = MIN_TASKS * ROWS_PER_TASK
# MLlib scores one row at a time across all trees. Above this node count, vectorised scoring per tree is faster.
MANY_NODES = 20_000

# The matrix decomposition bundled with Spark is not thread-safe: concurrent calls can fail to converge.
_PCA_LOCK = Lock()


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. ``loss_weight`` scales the summed logistic loss relative to the L2 penalty.

    Trees sample rows per partition, so ``training_tasks`` affects the model and is saved with it. It is independent of
    the cluster, and defaults to one task per ``ROWS_PER_TASK`` training rows with a minimum of ``MIN_TASKS``.
    """

    seed: int = 42
    training_tasks: int | None = None
    loss_weight: float = 0.1
    logistic_iterations: int = 1000
    forest_trees: int = 300
    forest_depth: int = 8
    forest_leaf_rows: int = 20
    boosted_trees: int = 500
    boosted_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8


@dataclass(frozen=True)
class DefaultModel:
    """A fitted classifier with its feature scaler and the settings needed to reproduce it.

    If ``calibration`` is set, all predicted probabilities are calibrated.
    """

    kind: str
    scaler: Scaler
    classifier: Model
    settings: ModelSettings
    calibration: Calibration | None = None

    def score(self, accounts_df: DataFrame) -> DataFrame:
        """Add the ``probability`` of default to accounts with feature columns. Requires no fitting or shuffle."""
        return self.score_scaled(accounts_df, self.scaler.scaled())

    def score_scaled(self, rows: DataFrame, scaled: Column) -> DataFrame:
        """Add the ``probability`` of default from an array column of already scaled features."""
        if self.kind == "boosted" and self._has_many_nodes():
            trees = SavedBooster.of(rows.sparkSession, self.classifier).trees()
            scored_df = with_staged_margins(
                rows.withColumn("features", scaled), "features", trees, [len(trees)]
            )
            probability = expr("1 / (1 + exp(-margins[0]))")
        elif self.kind == "forest" and self._has_many_nodes():
            forest = to_vectorized_forest(rows.sparkSession, self.classifier)
            scored_df = with_forest_probability(
                rows.withColumn("features", scaled), "features", forest
            )
            probability = col("probability")
        else:
            scored_df = self.classifier.transform(
                rows.withColumn("features", array_to_vector(scaled))
            )
            probability = vector_to_array("probability")[1]
        scored_df = scored_df.select(*rows.columns, probability.alias("probability"))
        return (
            scored_df.withColumn("probability", self.calibration.applied("probability"))
            if self.calibration
            else scored_df
        )

    def _has_many_nodes(self) -> bool:
        return (
            self.classifier.totalNumNodes > MANY_NODES
            and self.classifier.getMaxDepth() <= MAX_DEPTH
        )

    def save(self, output: VersionedOutput, split: Split) -> None:
        """Commit the model with a snapshot of its split, so it can still be explained after the source data changes."""
        previous_commit = output.last_commit()
        version_dir = output.new_name()
        self.classifier.save(f"{output.path}/{version_dir}/classifier")
        split.rows.write.parquet(f"{output.path}/{version_dir}/split")
        metadata = {
            "scaler": self.scaler,
            "settings": self.settings,
            "calibration": self.calibration,
        }
        output.commit(
            previous_commit,
            kind=self.kind,
            folder=version_dir,
            **{key: asdict(value) for key, value in metadata.items() if value},
        )

    @classmethod
    def load(cls, output: VersionedOutput) -> "DefaultModel":
        metadata = output.current()
        classifier = MODEL_TYPES[metadata["kind"]].load(
            f"{output.path}/{metadata['folder']}/classifier"
        )
        settings = {
            name: value
            for name, value in metadata.get("settings", {}).items()
            if hasattr(ModelSettings, name)
        }
        calibration = (
            Calibration(**metadata["calibration"])
            if "calibration" in metadata
            else None
        )
        return cls(
            metadata["kind"],
            Scaler(**metadata["scaler"]),
            classifier,
            ModelSettings(**settings),
            calibration,
        )


def load_split(output: VersionedOutput) -> DataFrame:
    """Load all rows of the split saved with the model in ``output``."""
    return output.spark.read.parquet(
        f"{output.path}/{output.current()['folder']}/split"
    )


def load_test_accounts(output: VersionedOutput) -> DataFrame:
    """Load the test set saved with the model in ``output``."""
    return load_split(output).filter("split = 'test'")


class TrainingSet:
    """Checkpointed, labelled accounts and their scaler, reusable across fits. ``counts`` maps labels to row counts."""

    def __init__(self, accounts_df: DataFrame, counts: dict[int, int]):
        if not any(counts.values()):
            raise ValueError("there are no labelled accounts to train on")
        self.counts = counts
        self._is_large = sum(counts.values()) > LARGE_BOOK
        self.scaler = Scaler.fit(accounts_df, MODEL_FEATURES)
        self.vectors = accounts_df.select(
            "id", "label", array_to_vector(self.scaler.scaled()).alias("features")
        )

    @classmethod
    def of(cls, split: Split) -> "TrainingSet":
        """Build from the training rows of a split, so test rows cannot leak into scaling, class weights or fitting."""
        return cls(split.rows.filter("split = 'train'"), split.train_counts)

    def fit(self, kind: str, settings: ModelSettings = ModelSettings()) -> DefaultModel:
        trainers = {
            "logistic": self._fit_logistic,
            "forest": self._fit_forest,
            "boosted": self._fit_boosted,
        }
        if kind not in trainers:
            raise ValueError(f"unknown model {kind!r}; choose from {list(trainers)}")
        train_df = self._laid_out(self.vectors, kind, settings)
        return DefaultModel(
            kind, self.scaler, trainers[kind](train_df, settings), settings
        )

    def boost_while_improving(
        self,
        validation_df: DataFrame,
        settings: ModelSettings = ModelSettings(),
        least_gain: float = 0.0,
    ) -> DefaultModel:
        """Train boosted trees, stopping early when a round fails to cut validation loss by the fraction ``least_gain``.

        ``boosted_trees`` is an upper limit. The returned settings hold the final tree count, so ``fit`` reproduces the
        model. ``validation_df`` must be labelled; it is scaled and weighted like training data but never fitted on.
        """
        if validation_df.isEmpty():
            raise ValueError("there are no validation accounts to stop by")
        validation_vectors_df = validation_df.select(
            "id", "label", array_to_vector(self.scaler.scaled()), lit(True)
        )
        combined_df = self._laid_out(
            self.vectors.withColumn("watched", lit(False)).union(validation_vectors_df),
            "boosted",
            settings,
        )
        if self._is_large:
            gbt_model = self._boost_blocks(
                combined_df.filter("NOT watched"),
                settings,
                combined_df.filter("watched"),
                least_gain,
            )
        else:
            gbt_model = self._fit_boosted(
                combined_df,
                settings,
                validationIndicatorCol="watched",
                validationTol=least_gain,
            )
        return DefaultModel(
            "boosted",
            self.scaler,
            gbt_model,
            replace(settings, boosted_trees=gbt_model.getNumTrees),
        )

    def _laid_out(
        self, vectors_df: DataFrame, kind: str, settings: ModelSettings
    ) -> DataFrame:
        """Add class weights, then repartition and sort by ``id`` so that seeded sampling is reproducible.

        Large datasets are not checkpointed again for each fit, since the copies would remain on disk afterwards.
        """
        weight_fn = positive_weight if kind == "boosted" else balanced_weight
        weighted_df = vectors_df.withColumn("weight", weight_fn("label", self.counts))
        n_partitions = settings.training_tasks or max(
            ceil(sum(self.counts.values()) / ROWS_PER_TASK), MIN_TASKS
        )
        partitioned_df = weighted_df.repartition(
            n_partitions, "id"
        ).sortWithinPartitions("id")
        return partitioned_df if self._is_large else checkpoint(partitioned_df)

    def _fit_logistic(self, rows: DataFrame, settings: ModelSettings) -> PipelineModel:
        """Fit a logistic regression on the principal components of the features.

        A rotation changes neither the loss nor the L2 penalty, so the optimum is the same. The features are highly
        correlated, however, and on uncorrelated components the solver needs a fifth of the passes over the data.
        """
        estimator = LogisticRegression(
            featuresCol="axes",
            weightCol="weight",
            # MLlib averages the loss over the total weight, which equals the row count with balanced class weights.
            regParam=1 / (settings.loss_weight * sum(self.counts.values())),
            standardization=False,
            maxIter=settings.logistic_iterations,
            tol=1e-9,
        )
        rows.persist()
        try:
            pca_pipeline = _fit_pca(rows)
            lr_model = estimator.fit(pca_pipeline.transform(rows))
        finally:
            rows.unpersist()
        return PipelineModel(
            [*pca_pipeline.stages, strip_training_summary(rows.sparkSession, lr_model)]
        )

    def _fit_forest(
        self, rows: DataFrame, settings: ModelSettings
    ) -> RandomForestClassificationModel:
        if self._is_large:
            tree_params = (
                settings.forest_trees,
                settings.forest_depth,
                settings.forest_leaf_rows,
            )
            ensemble = grow_forest(
                rows,
                _to_class_weight_array(balanced_weights(self.counts)),
                *tree_params,
                settings.seed,
            )
            return build_forest_model(rows.sparkSession, *ensemble)
        estimator = RandomForestClassifier(
            weightCol="weight",
            numTrees=settings.forest_trees,
            maxDepth=settings.forest_depth,
            minInstancesPerNode=settings.forest_leaf_rows,
            featureSubsetStrategy="sqrt",
            seed=settings.seed,
            cacheNodeIds=True,
        )
        return strip_training_summary(rows.sparkSession, estimator.fit(rows))

    def _fit_boosted(
        self, rows: DataFrame, settings: ModelSettings, **early_stopping_kwargs
    ) -> GBTClassificationModel:
        if self._is_large:
            return self._boost_blocks(rows, settings)
        estimator = GBTClassifier(
            weightCol="weight",
            maxIter=settings.boosted_trees,
            maxDepth=settings.boosted_depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(float(settings.feature_share)),
            seed=settings.seed,
            checkpointInterval=4,
            **early_stopping_kwargs,
        )
        return estimator.fit(rows)

    def _boost_blocks(
        self, rows: DataFrame, settings: ModelSettings, *early_stopping_args
    ) -> GBTClassificationModel:
        tree_params = (
            settings.boosted_trees,
            settings.boosted_depth,
            settings.learning_rate,
        )
        sampling_params = settings.row_share, settings.feature_share, settings.seed
        ensemble = boost(
            rows,
            _to_class_weight_array(positive_weights(self.counts)),
            *tree_params,
            *sampling_params,
            *early_stopping_args,
        )
        return build_gbt_model(rows.sparkSession, *ensemble)


def _to_class_weight_array(weights: dict[int, float]) -> np.ndarray:
    return np.array([weights.get(label, 0.0) for label in (0, 1)])


def _fit_pca(rows: DataFrame) -> PipelineModel:
    """Fit a PCA pipeline that drops components with near-zero variance."""
    with _PCA_LOCK:
        pca_model = PCA(
            k=len(MODEL_FEATURES), inputCol="features", outputCol="rotated"
        ).fit(rows)
    n_components = max(int((pca_model.explainedVariance.toArray() > 1e-12).sum()), 1)
    return PipelineModel(
        [
            pca_model,
            VectorSlicer(
                inputCol="rotated", outputCol="axes", indices=[*range(n_components)]
            ),
        ]
    )


def select_model_inputs(accounts_df: DataFrame) -> DataFrame:
    """Return the id, label and model features of cleaned accounts."""
    return with_features(accounts_df).select("id", "label", *MODEL_FEATURES)


def split_accounts(accounts_df: DataFrame, seed: int = ModelSettings.seed) -> Split:
    """Split the labelled accounts 80/20 into training and test sets, stratified by label."""
    return stratified_split(
        checkpoint(filter_labelled(accounts_df)), "label", "id", seed=seed
    )


def predict_defaults(
    model: DefaultModel, split: Split, threshold: float = 0.5
) -> DataFrame:
    """Return the probability of default and predicted class for every account in a split."""
    predicted = (col("probability") >= threshold).cast("int").alias("predicted")
    return model.score(spread(split.rows)).select(
        "id", "label", "split", "probability", predicted
    )


def get_logistic_weights(classifier: PipelineModel) -> tuple[np.ndarray, float]:
    """Return the logistic model's coefficients, mapped from PCA space back to the scaled features, and intercept."""
    pca_model, slicer, lr_model = classifier.stages
    return (
        pca_model.pc.toArray()[:, slicer.getIndices()]
        @ lr_model.coefficients.toArray(),
        lr_model.intercept,
    )


def fit_logistic_coefficients(
    accounts_df: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit the logistic model on all labelled accounts and return its coefficients and final objective value."""
    labelled_df = checkpoint(filter_labelled(accounts_df))
    training_set = TrainingSet(
        labelled_df, dict(labelled_df.groupBy("label").count().collect())
    )
    classifier = training_set.fit("logistic", settings).classifier
    coefficients, intercept = get_logistic_weights(classifier)

    margins_df = classifier.transform(training_set.vectors).select(
        balanced_weight("label", training_set.counts).alias("weight"),
        (vector_to_array("rawPrediction")[1] * expr("1 - 2 * label")).alias("wrong"),
    )
    loss = expr("sum(weight * (greatest(wrong, 0) + log1p(exp(-abs(wrong)))))")
    objective_df = margins_df.agg(
        (settings.loss_weight * loss + float(coefficients @ coefficients) / 2).alias(
            "objective"
        )
    )
    named_coefficients = arrays_zip(
        lit([*MODEL_FEATURES, "intercept"]), lit([*coefficients.tolist(), intercept])
    )
    return objective_df.select(
        inline(named_coefficients).alias("feature", "coefficient"), "objective"
    )
