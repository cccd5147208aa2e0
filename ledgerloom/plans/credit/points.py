"""A logistic regression credit scorecard with integer points that a credit officer can add up by hand.

Each feature is binned and encoded as its weight of evidence (WoE) before fitting. This lets the scorecard capture
non-linear and non-monotonic risk, and assign separate points to missing values.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, lit, when

from ledgerloom.functions.numeric import sigmoid
from ledgerloom.operators.binning import MISSING_BIN, Bins, compute_weight_of_evidence
from ledgerloom.plans.credit.accounts import filter_labelled
from ledgerloom.plans.credit.features import AGE_GROUPS, MODEL_FEATURES
from ledgerloom.sources.store import VersionedOutput
from ledgerloom.sources.workspace import checkpoint


@dataclass(frozen=True)
class ScorecardSettings:
    """Scorecard scaling, feature selection and regularisation settings.

    ``anchor_points`` is the score at good:bad odds of ``anchor_odds``, and ``doubling_points`` is the points to double
    the odds (PDO). A feature is dropped if it is ``excluded``, as personal attributes are by default, or if its
    information value is below ``least_information``. ``penalty`` scales the L2 penalty relative to the mean loss.
    """

    n_bins: int = 10
    least_information: float = 0.02
    penalty: float = 0.01
    anchor_points: int = 600
    anchor_odds: float = 10.0
    doubling_points: int = 40
    excluded: Sequence[str] = ("sex", "marriage", "age", *AGE_GROUPS)

    def __post_init__(self):
        if min(self.anchor_odds, self.doubling_points) <= 0:
            raise ValueError(
                "the anchor's odds and the points that double them must be above 0"
            )
        if unknown_features := set(self.excluded) - set(MODEL_FEATURES):
            raise ValueError(
                f"there are no features {sorted(unknown_features)} to exclude"
            )

    @property
    def points_per_log_odds(self) -> float:
        return self.doubling_points / log(2)

    @property
    def points_at_even_odds(self) -> float:
        return self.anchor_points - self.points_per_log_odds * log(self.anchor_odds)


def _lookup_by_bin(bin_values: Sequence[float], bin_index: Column) -> Column:
    """Look up a bin's value in ``bin_values``, whose first entry is for the missing-value bin."""
    return get(lit(list(bin_values)), bin_index - MISSING_BIN)


@dataclass(frozen=True)
class PointsCard:
    """A scorecard that adds each feature's bin ``points`` to ``base_points``. Higher scores mean lower risk."""

    settings: ScorecardSettings
    bins: Bins
    base_points: int
    points: dict[str, list[int]]

    @classmethod
    def fit(
        cls, accounts_df: DataFrame, settings: ScorecardSettings = ScorecardSettings()
    ) -> "PointsCard":
        """Fit to all labelled accounts with features, which must hold both outcomes. They are read three times.

        No weight may be negative, so a bin with more evidence of default never earns more points. A bin in which no
        account was seen earns none. Only one row per feature and bin is fetched.
        """
        labelled_df = filter_labelled(accounts_df)
        bins = Bins.fit(
            labelled_df,
            [feature for feature in MODEL_FEATURES if feature not in settings.excluded],
            settings.n_bins,
        )
        woe_df = compute_weight_of_evidence(labelled_df, bins).filter(
            col("information_value") >= settings.least_information
        )
        woe_by_feature = {}
        for feature, bin_index, woe in sorted(
            woe_df.select("feature", "bin", "evidence").collect()
        ):
            woe_by_feature.setdefault(feature, [0.0] * (len(bins.cuts[feature]) + 2))[
                bin_index - MISSING_BIN
            ] = woe
        if not woe_by_feature:
            raise ValueError(
                "no feature tells defaulting accounts from others; are there accounts of both outcomes?"
            )

        encoded_features = array(
            *(
                _lookup_by_bin(woe_by_bin, bins.of(feature))
                for feature, woe_by_bin in woe_by_feature.items()
            )
        )
        lr_model = LogisticRegression(
            regParam=settings.penalty,
            standardization=False,
            lowerBoundsOnCoefficients=Matrices.dense(
                1, len(woe_by_feature), [0.0] * len(woe_by_feature)
            ),
        ).fit(
            checkpoint(
                labelled_df.select(
                    "label", array_to_vector(encoded_features).alias("features")
                )
            )
        )

        scale = settings.points_per_log_odds
        points = {
            feature: [round(-scale * coefficient * woe) for woe in woe_by_bin]
            for (feature, woe_by_bin), coefficient in zip(
                woe_by_feature.items(), lr_model.coefficients.toArray().tolist()
            )
        }
        base_points = round(settings.points_at_even_odds - scale * lr_model.intercept)
        return cls(
            settings,
            bins,
            base_points,
            {
                feature: bin_points
                for feature, bin_points in points.items()
                if any(bin_points)
            },
        )

    def score(self, accounts_df: DataFrame) -> DataFrame:
        """Add each account's total ``points`` and implied ``probability`` of default, without a shuffle."""
        feature_points = (
            _lookup_by_bin(bin_points, self.bins.of(feature))
            for feature, bin_points in self.points.items()
        )
        log_odds = (
            self.settings.points_at_even_odds - col("points")
        ) / self.settings.points_per_log_odds
        scored_df = accounts_df.withColumn(
            "points", sum(feature_points, lit(self.base_points))
        )
        return scored_df.withColumn("probability", sigmoid(log_odds))

    def lines(self, accounts_df: DataFrame) -> DataFrame:
        """Return the scorecard as a table, with the labelled account count and default rate of each non-empty bin."""
        feature_points = [
            when(col("feature") == feature, _lookup_by_bin(bin_points, col("bin")))
            for feature, bin_points in self.points.items()
        ]
        scorecard_df = compute_weight_of_evidence(accounts_df, self.bins).select(
            *[
                "feature",
                "bin",
                "above",
                "up_to",
                "n",
                col("positive_rate").alias("default_rate"),
            ],
            coalesce(*feature_points, lit(None).cast("int")).alias("points"),
            lit(self.base_points).alias("base_points"),
        )
        return scorecard_df.dropna(subset=["points"])

    def save(self, output: VersionedOutput) -> None:
        output.commit(output.last_commit(), card=asdict(self))

    @classmethod
    def load(cls, output: VersionedOutput) -> "PointsCard":
        params = output.current()["card"]
        return cls(
            ScorecardSettings(**params["settings"]),
            Bins(**params["bins"]),
            params["base_points"],
            params["points"],
        )
