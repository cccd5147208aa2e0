"""Explain a saved model's predictions on its held-out accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, count, desc, expr, get, inline, lit

from ledgerloom.operators.attribution import (
    MAX_DEPTH,
    with_contributions,
    with_staged_margins,
)
from ledgerloom.operators.binning import Bins
from ledgerloom.operators.dependence import partial_dependence
from ledgerloom.operators.evaluation import compute_ranking_metrics
from ledgerloom.operators.ordered import top_per_group
from ledgerloom.operators.permutation import permutation_importance
from ledgerloom.operators.scaling import Scaler, explode_features
from ledgerloom.plans.credit.models import DefaultModel
from ledgerloom.sources.saved_models import SavedBooster, forest_trees
from ledgerloom.sources.store import VersionedOutput
from ledgerloom.sources.tables import spread


class BoostedExplainer:
    """Explain the gradient-boosted model in ``output`` using its saved trees and train/test split.

    Margins and contributions are in log-odds of default. The full training set is used as the background data.
    """

    def __init__(self, output: VersionedOutput):
        metadata = output.current()
        if metadata["kind"] != "boosted":
            raise ValueError(
                f"{output.path} holds a {metadata['kind']} model, not a boosted one"
            )
        scaler = Scaler(**metadata["scaler"])
        model_path = f"{output.path}/{metadata['folder']}"
        accounts = spread(output.spark.read.parquet(f"{model_path}/split")).withColumn(
            "scaled", scaler.scaled()
        )
        self._features = scaler.features
        self._trees = SavedBooster(output.spark, f"{model_path}/classifier").trees()
        self._train = accounts.filter("split = 'train'")
        self._test = accounts.filter("split = 'test'")

    def staged_auc(self, every: int = 50) -> DataFrame:
        """Compute the held-out ROC AUC after the first tree, then at steps of ``every`` trees, and after the last."""
        stages = sorted({*range(1, len(self._trees), every), len(self._trees)})
        staged_scores = inline(arrays_zip(lit(stages), "margins")).alias(
            "model", "score"
        )
        scored = with_staged_margins(self._test, "scaled", self._trees, stages).select(
            "label", staged_scores
        )
        return compute_ranking_metrics(scored).selectExpr(
            "model AS n_trees", "n AS n_test", "roc_auc"
        )

    def attributions(self) -> DataFrame:
        """Decompose each held-out account's margin into a base value plus one contribution per feature."""
        return self._explain(self._test).select(
            "id", "feature", "value", "contribution", "base_value", "margin"
        )

    def riskiest_account(self) -> DataFrame:
        """Return contributions for the held-out account with the highest probability, breaking ties by lowest id."""
        scored = with_staged_margins(
            self._test, "scaled", self._trees, [len(self._trees)]
        )
        scored = scored.withColumn("probability", expr("1 / (1 + exp(-margins[0]))"))
        return self._explain(scored.orderBy(desc("probability"), "id").limit(1)).select(
            "feature",
            "id",
            "label",
            "probability",
            "value",
            "contribution",
            "base_value",
        )

    def _explain(self, accounts: DataFrame) -> DataFrame:
        contributions_df = with_contributions(
            accounts, self._train, "scaled", self._trees
        )
        return contributions_df.select(
            "*", explode_features(self._features, contribution="contributions")
        )


def importance(attributions: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` features by mean absolute contribution."""
    means = attributions.groupBy("feature").agg(
        expr("avg(abs(contribution)) AS importance"), count("*").alias("n_accounts")
    )
    return top_per_group(means, [], [desc("importance"), "feature"], k, "place").select(
        "place", *means.columns
    )


def compute_permutation_importance(
    model: DefaultModel, accounts: DataFrame, n_repeats: int = 3
) -> DataFrame:
    """Rank features by the drop in ROC AUC on labelled accounts when each is permuted. Supports any model type."""
    inputs_df = accounts.select("id", "label", model.scaler.scaled().alias("inputs"))
    return permutation_importance(
        inputs_df,
        model.scaler.features,
        model.score_scaled,
        n_repeats,
        model.settings.seed,
    )


def compute_partial_dependence(
    model: DefaultModel, accounts: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compute ``partial_dependence`` by ``feature`` and unscaled ``value``. Supports any model type.

    The grid consists of each feature's cut points for ``n_bins`` bins, plus its maximum. All-null features are omitted.
    """
    scaler = model.scaler
    cuts = Bins.fit(accounts, scaler.features, n_bins).cuts
    maxima = accounts.agg(*map(F.max, scaler.features)).first()
    raw_grid = [
        sorted({*cuts[name], float(maximum)}) if cuts[name] else []
        for name, maximum in zip(scaler.features, maxima)
    ]
    scaled_grid = [
        [
            0.0 if mean is None else (value - mean) / (stddev or 1)
            for value in feature_values
        ]
        for feature_values, mean, stddev in zip(
            raw_grid, scaler.means, scaler.deviations
        )
    ]
    is_sum_of_trees = (
        model.kind == "forest"
        and not model.calibration
        and model.settings.forest_depth <= MAX_DEPTH
    )
    trees = (
        forest_trees(accounts.sparkSession, model.classifier) if is_sum_of_trees else ()
    )
    inputs_df = spread(accounts).select(scaler.scaled().alias("inputs"))
    curves = partial_dependence(inputs_df, scaled_grid, model.score_scaled, trees)
    value_lookup = array(
        *(lit(feature_values).cast("array<double>") for feature_values in raw_grid)
    )
    return curves.select(
        get(lit(scaler.features), "position").alias("feature"),
        get(get(value_lookup, "position"), "step").alias("value"),
        *curves.drop("position", "step").columns,
    )
