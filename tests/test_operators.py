"""Test the distributed operators against brute-force results on skewed data with a hot key and a hot value."""

from fractions import Fraction
from itertools import combinations
from math import prod
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from ledgerloom.operators import cleaning, joins, ordered, profiling, quantiles, rolling
from ledgerloom.operators.correlation import column_correlations, correlation_tests
from ledgerloom.operators.itemsets import find_frequent_itemsets
from ledgerloom.operators.monthly import monthly_trend, resample_monthly
from tests.building import column, day, make_df, collect_sorted_tuples

SCHEMA = "id int, key string, x double, y double"


@pytest.fixture(scope="module")
def skewed():
    rng = Random(1)
    keys = ["hot"] * 6 + [None, "a", "b"]
    xs = [rng.choice([None, 5.0, 5.0, rng.gauss(0, 9)]) for _ in range(300)]
    rows = [(rng.choice(keys), x, rng.randrange(40)) for x in xs]
    return [(row_id, *row) for row_id, row in enumerate([*rows, ("single", 1.0, 1)])]


def groups(rows):
    return {
        key: [row for row in rows if row[1] == key] for key in {row[1] for row in rows}
    }


def largest_partition_fraction(df):
    sizes = column(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_running_totals_and_lags_span_partitions(spark, huge, skewed):
    order = ordered.RangePartitionedOrder(
        make_df(spark, SCHEMA, skewed), ["key"], ["id"]
    )
    totals = {
        row.id: (row.y_so_far, row.y_overall)
        for row in order.running_totals("y").collect()
    }
    lags = {row.id: row.before for row in order.previous("x", "before").collect()}
    for group_rows in groups(skewed).values():
        ids, _, xs, ys = zip(*group_rows)
        assert [totals[row_id] for row_id in ids] == [
            (running_total, sum(ys)) for running_total in np.cumsum(ys)
        ]
        assert [lags[row_id] for row_id in ids] == [None, *xs[:-1]]


def test_row_number_distributes_hot_key_across_partitions(spark, huge):
    numbered_df = ordered.with_row_number(
        spark.range(8000).withColumn("key", lit("hot")), ["key"], ["id"], "n"
    )
    assert numbered_df.where("n != id + 1").isEmpty()
    assert largest_partition_fraction(numbered_df.where("n > 0")) < 0.2


def test_rank_matches_pandas_for_ties_and_nulls(spark, huge, skewed):
    ranked_df = ordered.with_rank(make_df(spark, SCHEMA, skewed), "x", "rank")
    expected = pd.Series([row[2] for row in skewed]).rank(
        method="min", ascending=False, na_option="top"
    )
    assert column(ranked_df, "rank", "id") == expected.tolist()


def test_top_values_keep_all_ties(spark):
    df = make_df(
        spark,
        "year int, total int",
        [(None, total) for total in (9, 9, 8, 7, 6, 5, 4, None)],
    )
    assert column(
        ordered.top_values_per_group(df, ["year"], "total", 5, "r"), "r", "r"
    ) == [1, 1, 2, 3, 4, 5]


def test_quantiles_interpolate_like_numpy(spark, huge, skewed):
    probabilities = {"low": 0.0, "tenth": 0.1, "half": 0.5, "high": 1.0}
    actual = quantiles.exact_quantiles(
        make_df(spark, SCHEMA, skewed), ["key"], "x", probabilities
    ).collect()
    assert len(actual) == len(groups(skewed))
    for key, *values in actual:
        non_null_values = [row[2] for row in groups(skewed)[key] if row[2] is not None]
        assert values == pytest.approx(
            np.quantile(non_null_values, list(probabilities.values()))
        )


def test_equal_values_get_same_quantile_bucket(spark, huge, skewed):
    bucketed_df = quantiles.with_quantile_buckets(
        make_df(spark, SCHEMA, skewed), {"tile": col("y")}, 5
    )
    ys = [row[3] for row in skewed]
    assert column(bucketed_df, "tile", "id") == [
        1 + 5 * sum(other < y for other in ys) // len(ys) for y in ys
    ]


def test_large_lookup_join_returns_expected_rows_without_skew(spark, huge):
    df = spark.range(4000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 500) AS key"
    )
    lookup_df = make_df(
        spark,
        "key bigint, value bigint",
        [(None, -1), *((key, key * 2) for key in range(400))],
    )
    joined_df = joins.join_lookup(df, lookup_df, ["key"])
    expected = [
        -1 if row_id % 2 == 0 else row_id % 500 * 2 if row_id % 500 < 400 else None
        for row_id in range(4000)
    ]
    assert column(joined_df, "value", "id") == expected
    assert largest_partition_fraction(joined_df) < 0.2


def test_fan_out_join_distributes_hot_key_across_partitions(spark, huge):
    df = spark.range(2000).selectExpr("id", "string(id div 1990) AS key")
    details_df = make_df(spark, "key string, n int", [("0", 1), ("0", 2), ("0", 3)])
    joined_df = joins.fan_out(df, details_df, ["key"], "id", "left")
    assert joined_df.count() == joined_df.distinct().count() == 1990 * 3 + 10
    assert largest_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize(
    "forward, expected",
    [(True, {1: 2, 2: 2, 3: 5, 5: 5}), (False, {2: 2, 3: 2, 5: 5, 6: 5})],
)
def test_as_of_join_includes_exact_date_matches(spark, forward, expected):
    series_df = make_df(
        spark, "key string, seen date", [("a", day(2)), ("a", day(5)), ("b", day(3))]
    )
    query_rows = [*(("a", day(n)) for n in (1, 2, 3, 5, 6)), ("a", None), ("c", day(3))]
    query_df = make_df(spark, "key string, asked date", query_rows)
    matched_df = joins.join_as_of(
        query_df, series_df, ["key"], "asked", "seen", forward
    )
    assert {row.asked.day: row.seen.day for row in matched_df.collect()} == expected


def test_rolling_means_match_pandas_across_window_sizes(spark):
    rng = Random(2)
    values = [None if i == 60 else 1e15 if i == 3 else rng.random() for i in range(420)]
    window_sizes = {f"mean_{size}": size for size in (1, 2, 29, 30, 50, 200)}
    df = make_df(
        spark, "key int, id int, x double", [(0, *row) for row in enumerate(values)]
    )
    window_spec = Window.partitionBy("key").orderBy("id")
    steps = [
        rolling.rolling_mean("x", window_spec, size, name)
        for name, size in window_sizes.items()
    ]
    means = rolling.with_steps(df, *steps).toPandas()
    for name, size in window_sizes.items():
        expected = (
            pd.Series(values, dtype="float64").rolling(size).apply(np.mean, raw=True)
        )
        np.testing.assert_allclose(means.sort_values("id")[name], expected, rtol=1e-13)


def test_collapse_runs_uses_next_run_start_as_end_date(spark):
    df = make_df(
        spark,
        "key int, day date, label string",
        [(0, day(n), label) for n, label in enumerate("aaba", 1)],
    )
    runs = rolling.collapse_runs(df, *df.columns).collect()
    actual = [
        (run.label, run.start_date.day, run.end_date.day, run.n_rows) for run in runs
    ]
    assert sorted(actual) == [("a", 1, 3, 2), ("a", 4, 4, 1), ("b", 3, 4, 1)]


def test_duplicate_rows_are_numbered_across_blocks(spark, huge):
    df = make_df(spark, "a string", [(None,)] * 9 + [("",), ("x",), ("x",)])
    assert collect_sorted_tuples(cleaning.surplus_copies(df)) == [
        ("x", 2),
        *((None, n) for n in range(2, 10)),
    ]


def test_get_latest_records_preserves_nulls_in_latest_version(spark):
    df = make_df(
        spark, "key int, value int, version int", [(1, 5, 1), (1, None, 3), (1, 7, 2)]
    )
    assert collect_sorted_tuples(
        cleaning.get_latest_records(df, ["key"], "version", first=F.min("version"))
    ) == [(1, None, 3, 1)]


def test_correlation_tests_match_pandas(spark, huge, skewed):
    constant_rows = [(1000 + i, "constant", 0.1, i) for i in range(7)]
    df = make_df(spark, SCHEMA, skewed + constant_rows)
    result_df = correlation_tests(
        df.select("id", "x"), df.drop("x"), ["id"], ["key"], ["x"], "y"
    ).drop("signal")
    results_by_key = {row.key: row for row in result_df.collect()}
    for key in ("hot", "a", "b", None):
        pairs = pd.DataFrame([row[2:] for row in groups(skewed)[key]]).dropna()
        assert results_by_key[key].n == len(pairs)
        assert results_by_key[key].pearson_r == pytest.approx(pairs.corr().iat[0, 1])
        assert results_by_key[key].spearman_r == pytest.approx(
            pairs.rank().corr().iat[0, 1]
        )
    assert tuple(results_by_key["constant"])[1:] == (7, None, None, None, None)
    assert tuple(results_by_key["single"])[1:] == (1, None, None, None, None)


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(3)
    baskets = [rng.sample("abcdefg", rng.randint(1, 5)) for _ in range(100)] + [
        [f"rare{n}" for n in range(300)]
    ]

    def support(items):
        return sum(set(items) <= set(basket) for basket in baskets) / len(baskets)

    candidates = [
        items for size in range(1, 8) for items in combinations("abcdefg", size)
    ]
    df = make_df(spark, "items array<string>", [(basket,) for basket in baskets])
    actual = {
        tuple(row["items"]): row.lift
        for row in find_frequent_itemsets(df, Fraction(7, 101), 2).collect()
    }
    expected = {
        items: support(items) / prod(map(support, items))
        for items in candidates
        if support(items) >= 7 / 101
    }
    assert actual == pytest.approx(expected)


def test_missing_months_are_zero_filled(spark):
    df = make_df(
        spark,
        "key string, day date, x double",
        [("a", day(15), 10.0), ("a", day(62), 4.0), ("a", None, 9.0)],
    )
    assert column(resample_monthly(df, "day", "x"), "x", "month_end") == [
        10.0,
        0.0,
        4.0,
    ]
    assert tuple(monthly_trend(df, *df.columns).first()) == pytest.approx(
        ("a", 3, -3.0, 23 / 3, -4 / 3)
    )
    assert collect_sorted_tuples(monthly_trend(df.limit(1), *df.columns)) == [
        ("a", 1, None, None, None)
    ]


def test_profiling_handles_empty_table(spark):
    empty_df = make_df(spark, "x double, text string", [])
    assert collect_sorted_tuples(profiling.describe_numbers(empty_df, ["x"])) == [
        ("x", 0, 0, *[None] * 7)
    ]
    assert collect_sorted_tuples(
        profiling.describe_text(empty_df, ["text"], ["ERROR"])
    ) == [("text", 0, 0, 0, 0, None, 0)]
    assert collect_sorted_tuples(profiling.estimate_quartiles(empty_df, ["x"])) == [
        ("x", 0, None, None, None)
    ]
    assert collect_sorted_tuples(column_correlations(empty_df, ["x"])) == [
        ("x", "x", 0, None)
    ]


def test_estimated_quartiles_are_within_error_bound(spark):
    df = spark.range(100_000, numPartitions=7).selectExpr(
        "if(id % 10 = 0, double('NaN'), id * 7919 % 100000) AS x"
    )
    _, n, *estimates = profiling.estimate_quartiles(df, ["x"]).first()
    values = np.sort(
        [row_id * 7919 % 100_000 for row_id in range(100_000) if row_id % 10]
    )
    assert n == len(values)
    assert np.searchsorted(values, estimates) == pytest.approx(
        [n / 4, n / 2, 3 * n / 4], abs=n / 10_000 + 1
    )


def test_text_profile_plan_has_no_sort(spark, capsys):
    df = make_df(
        spark,
        "a string, b string",
        [("y", None), ("y", None), ("?", None), ("x", None), ("x", None)],
    )
    profile_df = profiling.describe_text(df, df.columns, ["?", "y"])
    profile_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert collect_sorted_tuples(profile_df) == [
        ("a", 5, 5, 3, 3, "x", 2),
        ("b", 5, 0, 0, 0, None, 0),
    ]
