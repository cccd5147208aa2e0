from math import inf, nan, sin

import numpy as np
import pandas as pd
import pytest

from ledgerloom.operators.rolling import with_steps
from ledgerloom.plans.market import comparisons, indicators, jobs
from ledgerloom.plans.market.portfolio import backtest_phase_portfolios
from ledgerloom.plans.market.weekly import compute_weekly_signals
from tests.building import (
    column,
    day,
    make_bar_delivery,
    make_df,
    write_source_table,
    collect_sorted_tuples,
)


def make_bars_df(spark, closes, volumes=None):
    rows = [
        ("T", day(n), close, volumes and volumes[n]) for n, close in enumerate(closes)
    ]
    return make_df(
        spark,
        "ticker string, bar_date date, close double, volume double",
        reversed(rows),
    )


def test_ema_is_seeded_with_first_close(spark):
    assert column(
        with_steps(make_bars_df(spark, [1, 2, 3]), indicators.ema(3)),
        "ema_3",
        "bar_date",
    ) == [1, 1.5, 2.25]


def test_ema_and_macd_match_pandas_across_blocks(spark):
    closes = pd.Series(
        np.exp(np.random.default_rng(0).normal(0, 0.05, 40_000).cumsum())
    )
    closes[1023] *= 1e9
    steps = [indicators.macd(), *map(indicators.ema, (2, 21, 200))]
    actual = (
        with_steps(make_bars_df(spark, closes), *steps)
        .toPandas()
        .sort_values("bar_date", ignore_index=True)
    )

    def pandas_ema(values, span):
        return values.ewm(span=span, adjust=False).mean()

    for span in (2, 21, 200):
        np.testing.assert_allclose(
            actual[f"ema_{span}"], pandas_ema(closes, span), rtol=1e-11
        )
    expected_macd = pandas_ema(closes, 12) - pandas_ema(closes, 26)
    scale = pandas_ema(closes, 26)
    np.testing.assert_allclose(actual.macd / scale, expected_macd / scale, atol=1e-13)
    np.testing.assert_allclose(
        actual.macd_signal / scale, pandas_ema(expected_macd, 9) / scale, atol=1e-13
    )


def test_rsi_is_null_without_losses_and_zero_without_gains(spark):
    rsi = column(
        with_steps(make_bars_df(spark, [10, 11, 13, 12, 11]), indicators.rsi(period=2)),
        "rsi",
        "bar_date",
    )
    assert rsi == pytest.approx([None, None, None, 200 / 3, 0])


def test_rsi_is_exactly_fifty_when_net_change_is_zero(spark):
    rsi_df = with_steps(
        make_bars_df(spark, [0.1, 0.7, 123.456, 0.3, 0.1]), indicators.rsi(period=4)
    )
    assert column(rsi_df, "rsi", "bar_date")[-1] == 50


def test_bollinger_bands_use_sample_stddev(spark):
    bands_df = with_steps(
        make_bars_df(spark, [1, 2, 3]), indicators.bands(size=3)
    ).where("bb_mid IS NOT NULL")
    assert collect_sorted_tuples(bands_df.select(*indicators.BAND_COLUMNS)) == [
        (4, 2, 0, 2, 0.75)
    ]


def test_on_balance_volume_skips_null_volume(spark):
    obv_df = with_steps(
        make_bars_df(spark, [10, 11, 11, 12, 9], [5, 7, 3, None, 4]),
        indicators.on_balance_volume(),
    )
    assert column(obv_df, "obv", "bar_date") == [0, 7, 7, None, 3]


def test_drawdown_is_zero_at_a_peak(spark):
    drawdown_df = with_steps(
        make_bars_df(spark, [100, 120, 90, 130]), indicators.drawdown()
    )
    assert column(drawdown_df, "drawdown", "bar_date") == [0, 0, -25, 0]


def test_moving_averages_are_exact_for_constant_price(spark):
    last = max(
        indicators.with_all_indicators(make_bars_df(spark, [0.1] * 200)).collect()
    )
    assert (last.sma_50, last.sma_200, last.bb_width, last.bb_pct, last.macd) == (
        0.1,
        0.1,
        0,
        None,
        0,
    )


@pytest.mark.parametrize("n_bars", [1, 200, 12_000])
def test_latest_indicators_match_last_row_of_full_history(spark, n_bars):
    history_df = make_bars_df(
        spark,
        [100 + 30 * sin(n / 40) + n % 7 for n in range(n_bars)],
        range(1, n_bars + 1),
    )
    expected = max(indicators.with_all_indicators(history_df).collect()).asDict()
    (latest,) = (
        indicators.latest_indicators(history_df).select(*expected, "n_bars").collect()
    )
    assert latest.asDict() == pytest.approx(expected | {"n_bars": n_bars}, abs=1e-10)


def test_phase_boundaries(spark):
    cases = [
        (1, 2, 2, 39.9, "Markdown"),
        (1, 2, 2, 40, "Accumulation"),
        (3, None, None, 50, "Accumulation"),
        (2, 3, 2, 60, "Transition"),
        (3, 3, 2, 50, "Markup"),
        (3, 3, 2, 70, "Markup"),
        (3, 2, 2, 60, "Transition"),
        (3, 1, 2, 70.1, "Distribution"),
        (3, 3, 2, None, "Transition"),
    ]
    df = make_df(
        spark,
        "close double, sma_50 double, sma_200 double, rsi double, expected string",
        cases,
    )
    assert column(df.withColumn("phase", indicators.phase_label()), "phase") == column(
        df, "expected"
    )


def test_missing_volume_column_omits_only_volume_indicators(spark):
    full_df = indicators.with_all_indicators(make_bars_df(spark, [1, 2]))
    no_volume_df = indicators.with_all_indicators(
        make_bars_df(spark, [1, 2]).drop("volume")
    )
    assert set(full_df.columns) - set(no_volume_df.columns) == {
        "volume",
        *indicators.VOLUME_COLUMNS,
    }
    assert collect_sorted_tuples(no_volume_df) == collect_sorted_tuples(
        full_df.select(*no_volume_df.columns)
    )


def test_pivot_prices_returns_one_column_per_selected_ticker(spark):
    rows = [
        make_bar_delivery(*bar)
        for bar in [
            ("A", 1, 1.0),
            ("A", 2, 2.0),
            ("B", 2, 5.0),
            ("B", 3, None),
            ("C", 4, 1.0),
        ]
    ]
    pivoted_df = comparisons.pivot_prices(
        make_df(spark, "price_bars", rows), ["A", "B"]
    )
    assert collect_sorted_tuples(pivoted_df) == [
        (day(1), 1.0, None),
        (day(2), 2.0, 5.0),
    ]


def test_non_trading_days_are_forward_filled_or_dropped(spark):
    rows = [
        *(make_bar_delivery("DAILY", n, 2.0**n) for n in range(1, 6)),
        *(make_bar_delivery("RESTS", n, n) for n in (1, 2, 4, 5)),
    ]
    inputs = make_df(spark, "price_bars", rows), make_df(
        spark, "assets", [("DAILY", "D", "m"), ("RESTS", "R", "m")]
    )
    assert column(
        comparisons.aligned_returns(*inputs).where("ticker = 'RESTS'"),
        "ret",
        "bar_date",
    ) == [1, 0, 1, 0.25]
    assert column(
        comparisons.common_day_returns(*inputs), "ret", "ticker", "bar_date"
    ) == [1, 1, 1, 0.25]


def test_ingestion_adds_only_missing_assets_for_same_period(spark, tmp_path):
    def ingest(tickers, close, end):
        write_source_table(
            tmp_path / "in", "assets", [(ticker, ticker, "m") for ticker in tickers]
        )
        data_dir = write_source_table(
            tmp_path / "in",
            "price_bars",
            [make_bar_delivery(ticker, n, close) for ticker in "ABC" for n in (1, 2)],
        )
        return jobs.ingest_bars(
            spark, data_dir, str(tmp_path / "out"), day(1), day(end)
        )

    assert column(ingest("AZ", 1.0, end=2).rows, "close") == [1.0]
    assert ingest("AZ", 2.0, end=2).report == {"reused": True, "extended": False}
    assert column(ingest("ABZ", 3.0, end=2).rows, "close", "ticker") == [1.0, 3.0]
    assert column(ingest("A", 4.0, end=3).rows, "close") == [4.0, 4.0]
    assert column(
        jobs.read_asset(spark, str(tmp_path / "out"), "B", day(1), day(2)), "close"
    ) == [3.0]


def test_upsert_keeps_latest_record_regardless_of_merge_order(spark, tmp_path):
    original_df = make_df(
        spark,
        "price_bars",
        [
            make_bar_delivery("A", 1, 1.0),
            make_bar_delivery("A", 2, 2.0),
            make_bar_delivery("A", -400, 9.0),
        ],
    )
    restated_df = make_df(
        spark,
        "price_bars",
        [make_bar_delivery("A", 1, nan, late=5), make_bar_delivery("A", 3, 3.0)],
    )
    history = jobs.get_price_history_table(spark, str(tmp_path))
    jobs.merge_bars(history, restated_df)
    jobs.merge_bars(history, original_df)
    rows_before = collect_sorted_tuples(history.read())
    files_before = set(history.read().inputFiles())
    jobs.merge_bars(history, restated_df)

    assert collect_sorted_tuples(history.read()) == rows_before
    assert len(files_before & set(history.read().inputFiles())) == 1
    assert column(history.read(), "close", "bar_date") == [9.0, None, 2.0, 3.0]
    null_close_row = history.read().where("close IS NULL").first()
    assert (null_close_row.first_fetched_at.day, null_close_row.fetched_at.day) == (
        2,
        7,
    )


def test_single_day_upsert_rewrites_one_month_partition(spark, tmp_path):
    history = jobs.get_price_history_table(spark, str(tmp_path))
    jobs.merge_bars(
        history,
        make_df(
            spark, "price_bars", [make_bar_delivery("A", n, 1.0) for n in range(1, 100)]
        ),
    )
    files_before = set(history.read().inputFiles())
    jobs.merge_bars(
        history, make_df(spark, "price_bars", [make_bar_delivery("A", 100, 2.0)])
    )
    rewritten_df = spark.read.parquet(
        *(set(history.read().inputFiles()) - files_before)
    )
    assert column(rewritten_df, "bar_date", "bar_date") == [
        day(n) for n in range(92, 101)
    ]


def test_ema_includes_all_preceding_blocks(spark):
    closes = pd.Series([1e200] + [1.0] * 300)
    actual = column(
        with_steps(make_bars_df(spark, closes), indicators.ema(2)), "ema_2", "bar_date"
    )
    np.testing.assert_allclose(
        actual, closes.ewm(span=2, adjust=False).mean(), rtol=1e-11
    )


def test_portfolio_returns_use_previous_bar_weights(spark):
    lead_bars = [
        make_bar_delivery("LEAD", 2 * n, close)
        for n, close in enumerate([*range(114, 99, -1), 200, 100])
    ]
    other_bars = [
        make_bar_delivery("A", 1, 10.0),
        make_bar_delivery("A", 29, 11.0),
        make_bar_delivery("B", 30, 4.0),
        make_bar_delivery("B", 31, 6.0),
    ]
    assets_df = make_df(
        spark,
        "assets",
        [
            (ticker, ticker, "m", None, "LEAD")
            for ticker in ("LEAD", "A", "B", "UNTRADED")
        ],
    )
    backtest_df = backtest_phase_portfolios(
        make_df(spark, "price_bars", lead_bars + other_bars),
        assets_df,
        {"Markdown": (0.5, 0.2)},
    )
    rows = [row[2:] for row in sorted(backtest_df.collect())]
    assert len(rows) == 17 and rows[0] == ("Transition", 0, 0, 0, 0, 0, 100, 100)
    assert rows[14] == pytest.approx(
        ("Markdown", 0.5, 0.2, -100 / 101, 0, 0, 100, 1e4 / 114)
    )
    assert rows[15] == pytest.approx(
        ("Transition", 0.5, 0.2, 100, 10, 52, 152, 2e4 / 114)
    )
    assert rows[16] == pytest.approx(
        ("Accumulation", 0.5, 0.2, -50, 25, -20, 121.6, 1e4 / 114)
    )


def test_weekly_signals_start_on_monday_skip_missing_values_and_use_calendar_horizon(
    spark,
):
    daily_rows = [
        (1, nan, 12.0, -inf, 10.0, None),
        (2, 11.0, inf, 9.0, 12.0, 5.0),
        (7, 13.0, 15.0, 8.0, 20.0, 7.0),
        (8, None, None, None, 19.0, nan),
        (24, 1.0, 2.0, 3.0, 28.0, 4.0),
        (29, 1.0, 2.0, 3.0, 0.5, 4.0),
    ]
    schema = "ticker string, bar_date date, open double, high double, low double, close double, volume double"
    daily_df = make_df(
        spark, schema, [("T", day(n), *values) for n, *values in daily_rows]
    )
    assert sorted(compute_weekly_signals(daily_df, period=2, horizon=2).collect()) == [
        ("T", day(1), 3, 11, 15, 8, 20, 12, None, None, pytest.approx(40)),
        (
            "T",
            day(8),
            1,
            None,
            None,
            None,
            19,
            None,
            None,
            None,
            pytest.approx(-1850 / 19),
        ),
        ("T", day(22), 1, 1, 2, 3, 28, 4, 90, "overbought", None),
        ("T", day(29), 1, 1, 2, 3, 0.5, 4, pytest.approx(900 / 36.5), "oversold", None),
    ]


def test_compare_markets_filters_by_period_and_overwrites_tables_on_rerun(
    spark, tmp_path
):
    closes = {
        "A": [999, 10, 20, 10, 15],
        "B": [1, 4, 2, None, 3],
        "C": [None, None, None, None, 7],
        "D": [5],
    }
    bar_rows = [
        make_bar_delivery(ticker, n, close)
        for ticker, series in closes.items()
        for n, close in enumerate(series)
    ]
    assets = [
        ("A", "a", "m", None, "A"),
        ("B", "b", "m", None, "A"),
        ("C", "c", "n", None, "A"),
        ("D", "d", "m"),
    ]
    data_dir = write_source_table(tmp_path / "in", "price_bars", bar_rows * 2)
    output_dir = str(tmp_path / "out")
    write_source_table(tmp_path / "in", "assets", assets)
    jobs.compare_markets(spark, data_dir, output_dir, day(1), day(5))
    rerun_result = jobs.compare_markets(spark, data_dir, output_dir, day(1), day(5))

    assert rerun_result.report == {"reused": True, "extended": False}
    a, b, c = collect_sorted_tuples(rerun_result.rows)
    assert [a[:5], b[:5], c[:5]] == [
        ("m", "A", "a", 4, day(4)),
        ("m", "B", "b", 3, day(4)),
        ("n", "C", "c", 1, day(4)),
    ]
    assert a[5:] == pytest.approx(
        (150, 3, 100 / 3, (17_500 / 3) ** 0.5, None, None, 1, "Transition", -25, -50)
    )
    assert b[5:] == pytest.approx(
        (75, 3, 0, 50, None, None, -((3 / 28) ** 0.5), "Transition", -25, -50)
    )
    assert c[5:] == (100, 0, None, None, None, None, None, "Transition", 0, 0)
    table_names = comparisons.MarketTables._fields
    row_counts = [
        jobs.get_comparison_table(spark, output_dir, name, day(1), day(5))
        .read()
        .count()
        for name in table_names
    ]
    assert row_counts == [9, 6, 7, 6, 4]
