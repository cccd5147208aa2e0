"""Bin numeric features by quantile and compare the bin distributions of two groups of rows.

Comparing label classes gives the weight of evidence (WoE), and comparing a baseline with a current sample gives the
population stability index (PSI). Each takes a single aggregation, which reduces every feature to a few rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    when,
)

from ledgerloom.operators.quantiles import cumulative_counts, value_at
from ledgerloom.operators.scaling import explode_features

MISSING_BIN = -1

# Conventional minimum PSI for each level of distribution shift.
PSI_THRESHOLDS = {"major": 0.25, "minor": 0.1}


def _is_finite(column: str) -> str:
    return f"abs(double(`{column}`)) < double('inf')"


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges (``cuts``) per feature. Bins are zero-indexed and right-closed; the outer two are unbounded.

    Null and non-finite values are assigned to ``MISSING_BIN``.
    """

    cuts: dict[str, list[float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], n_bins: int = 10) -> "Bins":
        """Fit bin edges at exact quantiles. Equal values share a bin, so a feature may have fewer than ``n_bins``.

        An edge at the maximum is lowered to the next distinct value, so that a frequent maximum gets its own bin.
        """
        if n_bins < 2 or not features:
            raise ValueError("there must be at least one feature and two bins")
        values = df.select(explode_features(features)).filter(_is_finite("value"))
        second_largest = "max(CASE WHEN n_so_far < n_overall THEN value END)"
        quantiles = [
            value_at("value", f"({i} * n_overall - 1) div {n_bins}")
            for i in range(1, n_bins)
        ]
        edges = array_distinct(
            array(
                *(
                    expr(f"least({quantile}, {second_largest})")
                    for quantile in quantiles
                )
            )
        )
        edges_by_feature = dict(
            cumulative_counts(values, ["feature"], "value")
            .groupBy("feature")
            .agg(edges)
            .collect()
        )
        return cls({name: edges_by_feature.get(name, []) for name in features})

    def of(self, feature: str) -> Column:
        """Return an expression for the bin index of ``feature``."""
        bin_index_sql = " + ".join(
            f"int(double(`{feature}`) > double('{edge}'))"
            for edge in self.cuts[feature]
        )
        return expr(f"if({_is_finite(feature)}, {bin_index_sql or 0}, {MISSING_BIN})")

    def ends(self) -> list[Column]:
        """Return the bounds ``above`` and ``up_to`` for the ``feature`` and ``bin`` columns.

        A bound is null on an unbounded side, and both are null for ``MISSING_BIN``.
        """
        feature_cases = (
            when(col("feature") == name, lit(edges))
            for name, edges in self.cuts.items()
        )
        edges = coalesce(*feature_cases).cast("array<double>")
        return [
            get(edges, col("bin") - 1).alias("above"),
            get(edges, "bin").alias("up_to"),
        ]


def compare_bin_distributions(
    df: DataFrame, bins: Bins, is_second: Column
) -> DataFrame:
    """Return the group counts ``n_first`` and ``n_second`` for each feature and non-empty bin.

    ``log_ratio`` is the log of the second group's proportion over the first's. ``divergence`` is the per-feature sum of
    ``log_ratio`` times the difference in proportions. Counts are smoothed by adding 0.5, so results stay finite when a
    bin is empty in one group. Both metrics are null if either group has no rows.
    """
    features = list(bins.cuts)
    feature_bins = arrays_zip(lit(features), array(*map(bins.of, features)))
    binned = df.select(
        is_second.alias("is_second"), inline(feature_bins).alias("feature", "bin")
    )
    counts = binned.groupBy("feature", "bin").agg(
        expr("count_if(NOT is_second) AS n_first"),
        expr("count_if(is_second) AS n_second"),
    )
    feature_window = Window.partitionBy("feature")

    def normalize_counts(count_col: str) -> Column:
        smoothed = col(count_col) + 0.5
        return when(
            F.sum(count_col).over(feature_window) > 0,
            smoothed / F.sum(smoothed).over(feature_window),
        )

    proportions = counts.withColumns(
        {"first": normalize_counts("n_first"), "second": normalize_counts("n_second")}
    )
    return proportions.withColumn("log_ratio", expr("ln(`second` / `first`)")).select(
        *["feature", "bin", *bins.ends(), "n_first", "n_second", "log_ratio"],
        F.sum(expr("(`second` - `first`) * log_ratio"))
        .over(feature_window)
        .alias("divergence"),
    )


def compute_weight_of_evidence(df: DataFrame, bins: Bins) -> DataFrame:
    """Compute each bin's weight of evidence (``evidence``) and each feature's ``information_value``.

    The weight of evidence is the shift in the log-odds of ``label`` 1. Rows with labels other than 0 or 1 are ignored.
    """
    return compare_bin_distributions(
        df.filter("label IN (0, 1)"), bins, expr("label = 1")
    ).selectExpr(
        *[
            "feature",
            "bin",
            "above",
            "up_to",
            "n_first + n_second AS n",
            "n_second / n AS positive_rate",
        ],
        *["log_ratio AS evidence", "divergence AS information_value"],
    )


def compute_population_stability(
    baseline: DataFrame, current: DataFrame, bins: Bins
) -> DataFrame:
    """Return both samples' row counts per bin, with each feature's PSI (``stability_index``) and ``shift`` level.

    Missing values contribute like any other bin. Sampling noise alone gives a PSI of roughly the number of bins
    divided by the size of the smaller sample, so the conventional thresholds require a few hundred rows.
    """
    baseline_df, current_df = (
        df.select(*bins.cuts, lit(is_current).alias("_is_current"))
        for df, is_current in ((baseline, False), (current, True))
    )
    psi = col("stability_index")
    levels = [
        when(psi >= threshold, level) for level, threshold in PSI_THRESHOLDS.items()
    ]
    comparison = compare_bin_distributions(
        baseline_df.union(current_df), bins, col("_is_current")
    ).withColumnsRenamed(
        {
            "n_first": "n_baseline",
            "n_second": "n_current",
            "divergence": "stability_index",
        }
    )
    return comparison.withColumn(
        "shift", coalesce(*levels, when(psi.isNotNull(), "none"))
    )
