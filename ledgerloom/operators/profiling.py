"""Column profiling: one output row per input column, computed in a single table scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, when

from ledgerloom.functions.statistics import QUARTILES
from ledgerloom.operators.ordered import RangePartitionedOrder
from ledgerloom.operators.quantiles import interpolate_quantiles


def value_counts(
    df: DataFrame, columns: Sequence[str], data_type: str = "string"
) -> DataFrame:
    """Return ``(column_name, value, n)`` for each distinct value of each column, including null."""
    typed_df = df.selectExpr(
        *(f"CAST(`{name}` AS {data_type}) AS `{name}`" for name in columns)
    )
    unpivoted_df = typed_df.unpivot([], list(columns), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(count("*").alias("n"))


def _padded_value_counts(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    """Return value counts plus a zero-count row per column, so that an empty table still gets a profile."""
    names_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return value_counts(df, columns, data_type).unionByName(
        names_df.withColumn("n", lit(0)), allowMissingColumns=True
    )


def describe_text(
    df: DataFrame, columns: Sequence[str], placeholders: Sequence[str]
) -> DataFrame:
    """Compute each column's row, non-null, placeholder and distinct counts, and its most frequent value."""
    counts = _padded_value_counts(df, columns, "string").withColumns(
        {
            "filled": expr("if(value IS NULL, 0, n)"),
            "placeholders": when(col("value").isin(*placeholders), col("n")),
        }
    )
    return counts.groupBy("column_name").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(filled) AS n_filled"),
        # collect_list on these few counts triggers hash aggregation. With min(struct) alone, Spark would sort all values.
        expr(
            "aggregate(collect_list(placeholders), 0L, (total, more) -> total + more) AS n_placeholders"
        ),
        expr("count(value) AS n_distinct"),
        expr("min(struct(-filled, value)).value AS top_value"),
        expr("max(filled) AS top_count"),
    )


def describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's counts, mean, sample standard deviation, min, max and exact quartiles."""
    counts = _padded_value_counts(df, columns, "double").selectExpr(
        "column_name",
        "value",
        "if(value IS NULL, 0, n) AS n",
        "if(value IS NULL, n, 0) AS missing",
        "coalesce(value * n, 0) AS mass",
    )
    cumulative_df = RangePartitionedOrder(
        counts, ["column_name"], ["value"]
    ).running_totals("n", "mass")
    sum_of_squares = "sum(n * pow(value - try_divide(mass_overall, n_overall), 2))"
    return cumulative_df.groupBy("column_name").agg(
        expr("sum(n) AS n"),
        expr("sum(missing) AS n_missing"),
        expr("try_divide(sum(mass), sum(n)) AS mean"),
        expr(
            f"CASE WHEN count(value) > 1 THEN sqrt({sum_of_squares} / (sum(n) - 1)) WHEN sum(n) > 1 THEN 0 END AS std"
        ),
        expr("min(value) AS min"),
        *interpolate_quantiles("value", QUARTILES),
        expr("max(value) AS max"),
    )


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Compute exact counts and quartiles with rank error up to ``n / accuracy``, using sketches to avoid a sort."""
    probabilities = ", ".join(map(str, QUARTILES.values()))
    sketches = [
        f"named_struct('n', count({value}), 'at', percentile_approx({value}, array({probabilities}), {accuracy}))"
        for value in (f"nanvl(double(`{name}`), NULL)" for name in columns)
    ]
    sketches_df = (
        df.selectExpr(*sketches)
        .toDF(*columns)
        .unpivot([], list(columns), "column_name", "sketch")
    )
    return sketches_df.selectExpr(
        "column_name",
        "sketch.n",
        *(f"sketch.at[{index}] AS {name}" for index, name in enumerate(QUARTILES)),
    )
