"""Monitor a deployed model for data drift and for fairness across demographic groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, try_divide, when

from ledgerloom.functions.numeric import in_bin
from ledgerloom.operators.binning import Bins, compute_population_stability
from ledgerloom.operators.cleaning import recode
from ledgerloom.operators.evaluation import confusion_matrix
from ledgerloom.plans.credit.accounts import CODE_NAMES, UNDOCUMENTED_CODES
from ledgerloom.plans.credit.features import AGE_GROUPS
from ledgerloom.plans.credit.models import DefaultModel
from ledgerloom.sources.workspace import checkpoint

# Demographic attributes used in the fairness audit, with display names for their documented codes.
DEMOGRAPHIC_ATTRIBUTES = {"sex": {"1": "Male", "2": "Female"}, **CODE_NAMES}
UNKNOWN = "Unknown"


def compute_drift(
    model: DefaultModel, split_df: DataFrame, accounts_df: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compute the population stability of each feature and ``probability`` in ``accounts_df`` against ``split_df``.

    No labels are needed, so drift can be detected before defaults are observed. The baseline is the training set for
    features and the test set for the probability, since a model is more confident on its own training data.
    """
    train_df = split_df.filter("split = 'train'")
    test_scores_df = checkpoint(model.score(split_df.filter("split = 'test'")))
    scored_df = checkpoint(model.score(accounts_df))
    feature_drift_df = compute_population_stability(
        train_df, scored_df, Bins.fit(train_df, model.scaler.features, n_bins)
    )
    return feature_drift_df.union(
        compute_population_stability(
            test_scores_df, scored_df, Bins.fit(test_scores_df, ["probability"], n_bins)
        )
    )


def compute_flag_rates_by_group(
    scored_df: DataFrame,
    accounts_df: DataFrame,
    threshold: float = 0.5,
    least_accounts: int = 30,
) -> DataFrame:
    """Compute flag rate, recall and false positive rate per ``model``, ``trait`` and ``segment``.

    ``scored_df`` has ``model``, ``id``, ``label`` and ``score``; ``accounts_df`` has one row per ``id``. Unmatched
    accounts and unusable codes map to ``UNKNOWN``. ``pass_ratio`` is the segment's unflagged rate divided by the
    trait's highest, and ``false_flag_gap`` is its false positive rate minus the trait's lowest. Only known segments
    with at least ``least_accounts`` accounts qualify as reference groups; if none does, both metrics are null.
    Rates with a zero denominator are also null.
    """
    segment_exprs = {
        attribute: [
            when(col(attribute).cast("string") == code, name)
            for code, name in code_names.items()
        ]
        for attribute, code_names in DEMOGRAPHIC_ATTRIBUTES.items()
    }
    segment_exprs["age"] = [
        when(in_bin("age", *bounds) == 1, name) for name, bounds in AGE_GROUPS.items()
    ]
    recoded_df = recode(accounts_df, UNDOCUMENTED_CODES)
    demographics_df = recoded_df.select(
        "id",
        *(
            coalesce(*exprs).alias(attribute)
            for attribute, exprs in segment_exprs.items()
        )
    )
    joined_df = (
        scored_df.select("model", "id", "label", "score")
        .join(demographics_df, "id", "left")
        .fillna(UNKNOWN, [*segment_exprs])
    )
    unpivoted_df = joined_df.unpivot(
        ["model", "label", "score"], [*segment_exprs], "trait", "segment"
    )

    confusion_df = confusion_matrix(
        unpivoted_df.withColumn("model", struct("model", "trait", "segment")), threshold
    )
    rates_df = confusion_df.selectExpr(
        "model.*",
        "tp + fp + fn + tn AS n",
        "try_divide(tp + fn, n) AS default_rate",
        "try_divide(tp + fp, n) AS flag_rate",
        "try_divide(tp, tp + fn) AS recall",
        "try_divide(fp, fp + tn) AS false_flag_rate",
    )
    attribute_window = Window.partitionBy("model", "trait")
    is_eligible = (col("n") >= least_accounts) & (col("segment") != UNKNOWN)
    min_rates = {
        rate: F.min(when(is_eligible, col(rate))).over(attribute_window)
        for rate in ("flag_rate", "false_flag_rate")
    }
    return rates_df.withColumns(
        {
            "pass_ratio": try_divide(1 - col("flag_rate"), 1 - min_rates["flag_rate"]),
            "false_flag_gap": col("false_flag_rate") - min_rates["false_flag_rate"],
        }
    )
