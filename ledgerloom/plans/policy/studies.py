"""Event studies that test statement signals against market outcomes.

``events`` has one row per statement and ticker. ``outcomes``, from ``event_outcomes``, has one per ticker and day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_samp, try_divide, when

from ledgerloom.functions.statistics import (
    least_squares,
    pearson,
    quartiles,
    has_multiple_values,
)
from ledgerloom.operators.correlation import correlation_tests
from ledgerloom.operators.ordered import top_per_group, with_row_number
from ledgerloom.plans.policy.events import (
    HORIZONS,
    MARKET_DATE_KEYS,
    join_on_market_date,
)
from ledgerloom.plans.policy.signals import KEYWORD_SIGNALS
from ledgerloom.sources.workspace import checkpoint

SIGNALS = (*KEYWORD_SIGNALS, "sentiment_mean")
MIN_PAIRS = 5


def returns_by_stance(events: DataFrame) -> DataFrame:
    """Summarise statement-day returns by ticker and stance, with a least-squares fit on the net score."""
    return events.groupBy("market", "ticker", "stance").agg(
        expr("count(day0_ret) AS n"),
        expr("avg(day0_ret) AS mean_return"),
        expr("stddev_samp(day0_ret) AS std_return"),
        *least_squares("net_hawk_score", "day0_ret"),
    )


def returns_by_surprise(events: DataFrame) -> DataFrame:
    """Summarise statement-day returns by ticker and surprise type. A ticker has at most one distinct return per day."""
    return events.groupBy("market", "ticker", "surprise_type").agg(
        expr("count(day0_ret) AS n"),
        expr("avg(day0_ret) AS mean_return"),
        *quartiles("day0_ret"),
    )


def volatility_by_uncertainty(events: DataFrame) -> DataFrame:
    """Compute each ticker's mean post-statement volatility and correlate volatility with ``uncertainty_count``."""
    return events.groupBy("market", "ticker").agg(
        count("*").alias("n"),
        avg("volatility").alias("mean_volatility"),
        when(count("*") >= MIN_PAIRS, pearson("uncertainty_count", "volatility")).alias(
            "r"
        ),
    )


def compare_to_benchmark(
    statements: DataFrame, outcomes: DataFrame, assets: DataFrame
) -> DataFrame:
    """Compute each asset's statement-day volatility ratio, beta and correlation against its same-market benchmark.

    Assets are joined to their benchmarks by date before the join with statements, so no ticker becomes a hot key.
    """
    statement_dates = statements.select(*MARKET_DATE_KEYS).distinct()
    returns = checkpoint(
        outcomes.select(*MARKET_DATE_KEYS, "ticker", "day0_ret")
        .dropna()
        .join(statement_dates, MARKET_DATE_KEYS)
    )
    benchmark_returns = returns.selectExpr(
        *MARKET_DATE_KEYS, "ticker AS benchmark_ticker", "day0_ret AS benchmark_ret"
    )
    asset_returns = returns.join(assets.select("ticker", "benchmark_ticker"), "ticker")
    ratio = try_divide(stddev_samp("day0_ret"), stddev_samp("benchmark_ret"))
    beta, _ = least_squares("benchmark_ret", "day0_ret", slope="beta")
    return (
        join_on_market_date(
            statements,
            asset_returns.join(
                benchmark_returns, [*MARKET_DATE_KEYS, "benchmark_ticker"]
            ),
        )
        .groupBy("market", "ticker", "benchmark_ticker")
        .agg(
            count("*").alias("n"),
            when(
                has_multiple_values("benchmark_ret"),
                ratio * has_multiple_values("day0_ret").cast("int"),
            ).alias("volatility_ratio"),
            beta,
            pearson("benchmark_ret", "day0_ret").alias("r"),
        )
    )


def correlation_screen(
    statements: DataFrame, outcomes: DataFrame, signal_columns: Sequence[str] = SIGNALS
) -> DataFrame:
    """Test every signal against every ticker's returns over every horizon, with no multiple-testing correction.

    A statement with a missing signal is still included in the tests of the other signals.
    """
    returns = outcomes.unpivot(
        [*MARKET_DATE_KEYS, "ticker"], HORIZONS, "horizon", "ret"
    )
    scores = statements.select("doc_id", *MARKET_DATE_KEYS, *signal_columns)
    correlations = correlation_tests(
        scores,
        returns,
        MARKET_DATE_KEYS,
        ["market", "ticker", "horizon"],
        signal_columns,
        "ret",
    )
    return _with_significance(
        correlations.filter(col("n") >= MIN_PAIRS),
        "market",
        "ticker",
        "signal",
        "horizon",
    )


def lagged_correlation(statements: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Test whether ``previous_score`` predicts each ticker's return on the next statement day."""
    correlations = correlation_tests(
        statements,
        outcomes,
        MARKET_DATE_KEYS,
        ["market", "ticker"],
        ["previous_score"],
        "day0_ret",
    )
    return _with_significance(correlations, "market", "ticker")


def _with_significance(correlations: DataFrame, *keys: str) -> DataFrame:
    """Flag significance using the unrounded p-values, then round the coefficients and p-values for display."""
    rounded_exprs = [
        f"round({name}, 4) AS {name}"
        for name in ("pearson_r", "pearson_p", "spearman_r", "spearman_p")
    ]
    flagged = correlations.withColumn(
        "significant_5pct", expr("(least(pearson_p, spearman_p) < 0.05) IS TRUE")
    )
    return flagged.selectExpr(*keys, "n", *rounded_exprs, "significant_5pct")


def _correlation_sort_order() -> list[Column | str]:
    return [F.abs("pearson_r").desc_nulls_last(), "ticker", "signal", "horizon"]


def with_correlation_rank(correlations: DataFrame) -> DataFrame:
    """Rank the tests within each market by descending absolute Pearson correlation."""
    return with_row_number(
        correlations, ["market"], _correlation_sort_order(), "place"
    ).withColumn("place", expr("int(place)"))


def top_correlations(correlations: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` tests with the largest absolute Pearson correlation in each market."""
    top_k = top_per_group(
        correlations, ["market"], _correlation_sort_order(), k, "place"
    )
    return top_k.select("market", "place", *correlations.drop("market").columns)
