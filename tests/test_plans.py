"""Tests for physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest

from ledgerloom.catalog import QUERIES
from ledgerloom.plans.market import bars
from ledgerloom.plans.market.bars import between, read_series
from ledgerloom.plans.policy.corpus import resolve_statement_links
from ledgerloom.plans.policy.signals import clean_statements, with_keyword_signals
from ledgerloom.plans.sales.export import parse_export
from ledgerloom.plans.sales.repair import repair_sales
from ledgerloom.sources.tables import read_table
from tests.building import KEYWORDS


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_all_indicators_share_one_scan_and_one_shuffle_by_ticker(
    spark, data_dir, plan_of
):
    operator_names = operators(plan_of(QUERIES["indicator_suite"](spark, data_dir)))
    assert (operator_names.count("Scan"), operator_names.count("Exchange")) == (1, 2)
    assert operator_names.count("Window") <= 4
    assert not [
        name for name in operator_names if re.search("Python|Arrow|Pandas|Join", name)
    ]


def test_partition_count_scales_with_bar_count(spark, data_dir, monkeypatch):
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        bars,
        "BARS_PER_TASK",
        read_table(spark, data_dir, "price_bars").count() // n_tasks,
    )
    assert read_series(spark, data_dir).rdd.getNumPartitions() >= n_tasks


def test_weekly_aggregation_reuses_ticker_partitioning(spark, data_dir, plan_of):
    operator_names = operators(plan_of(QUERIES["weekly_bar_signals"](spark, data_dir)))
    assert (operator_names.count("Scan"), operator_names.count("Exchange")) == (1, 2)


def test_scan_uses_date_filter_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(
        between(read_series(spark, data_dir), date(2020, 1, 1), date(2021, 1, 1))
    )
    assert (
        "GreaterThanOrEqual(bar_date,2020-01-01), LessThan(bar_date,2021-01-01)" in plan
    )
    assert (
        "ReadSchema: struct<ticker:string,bar_date:date,close:double,fetched_at:timestamp_ntz>"
        in plan
    )


def test_repair_sales_does_not_shuffle_transactions(spark, data_dir, plan_of):
    plan = plan_of(
        repair_sales(parse_export(read_table(spark, data_dir, "cafe_transactions")))
    )
    assert not [
        columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
        if "txn_id" in columns
    ]


def test_statements_are_cleaned_once_and_scored_without_shuffle(
    spark, data_dir, plan_of
):
    cleaned_df = clean_statements(read_table(spark, data_dir, "statements"))
    plan = plan_of(with_keyword_signals(cleaned_df, KEYWORDS))
    assert plan.count("For immediate release") == 1
    assert set(operators(plan)) <= {"Scan", "ColumnarToRow", "Project"}


@pytest.mark.parametrize(
    "name", ["statement_sentiment", "annual_signal_means", "statement_chunks"]
)
def test_filter_pushdown_does_not_duplicate_cleaning_expression(
    spark, data_dir, plan_of, name
):
    assert plan_of(QUERIES[name](spark, data_dir)).count("For immediate release") == 1


@pytest.mark.parametrize("name", ["statement_links", "page_bodies"])
def test_pages_are_parsed_once(spark, data_dir, plan_of, name):
    assert (
        operators(plan_of(QUERIES[name](spark, data_dir))).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    "name", ["event_window_returns", "post_event_returns", "threshold_cost_sweep"]
)
def test_date_and_grid_matching_avoids_cartesian_and_nested_loop_joins(
    spark, data_dir, plan_of, name
):
    operator_names = operators(plan_of(QUERIES[name](spark, data_dir)))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operator_names)


@pytest.mark.parametrize(
    "name", ["sentence_polarity", "statement_sentiment", "statement_signal_drivers"]
)
def test_exploded_sentence_rows_exclude_full_text(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    passthrough_columns = re.findall(
        r"\) Generate.*\nInput .*\nArguments: .*, \[([^\]]*)\], (?:true|false), \[",
        plan,
    )
    assert len(passthrough_columns) == operators(plan).count("Generate") > 0
    assert not [
        columns for columns in passthrough_columns if re.search("text|pieces", columns)
    ]
    assert plan.count("For immediate release") == 1


def test_only_linked_pages_are_parsed(spark, data_dir, plan_of):
    plan_tree = plan_of(
        resolve_statement_links(read_table(spark, data_dir, "crawled_pages"))
    ).split("\n\n")[0]
    assert re.search(r"ArrowEvalPython.*\n(.*Project.*\n)?.*Join LeftSemi", plan_tree)


@pytest.mark.parametrize(
    "name, table, n_scans",
    [
        ("correlation_screen", "statements", 1),
        ("correlation_screen", "price_bars", 1),
        ("statement_day_sensitivity", "price_bars", 1),
        ("sales_avg_transaction_value", "cafe_transactions", 2),
    ],
)
def test_large_table_scan_count_without_broadcasts(
    spark, data_dir, plan_of, huge, monkeypatch, name, table, n_scans
):
    plans, dataframe_cls = [], type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or checkpoint(df),
    )
    plans.append(plan_of(QUERIES[name](spark, data_dir)))
    assert len(re.findall(rf"Location: .*/{table}\.parquet", "".join(plans))) == n_scans
