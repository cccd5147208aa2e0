"""End-to-end query tests on small synthetic inputs, checked against hand-calculated results."""

from itertools import accumulate
from math import log, nan, sqrt

import pytest

from ledgerloom.catalog import QUERIES
from tests.building import (
    day,
    make_bar_delivery,
    write_source_table,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            write_source_table(tmp_path, table_name, rows)
        return collect_sorted_tuples(QUERIES[query_name](spark, str(tmp_path)))

    return run_query


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-9) for row in rows]


def make_bars_from_returns(ticker, pct_returns, first_day=1):
    """Build daily bars by compounding percentage returns from an initial close of 100."""
    closes = accumulate(
        pct_returns,
        lambda close, pct_return: close * (1 + pct_return / 100),
        initial=100.0,
    )
    return [
        make_bar_delivery(ticker, day_number, close)
        for day_number, close in enumerate(closes, first_day)
    ]


def make_assets(*tickers):
    """Build asset rows for one market, using the first ticker as the benchmark for the others."""
    return [
        (ticker, ticker, "m", None, tickers[0] if index else None)
        for index, ticker in enumerate(tickers)
    ]


def make_statements_and_terms(*texts):
    """Build statements on consecutive days from day 4, plus the policy terms used to score them."""
    statements = [
        (day_number, "m", day(day_number), 2024, "url", text)
        for day_number, text in enumerate(texts, 4)
    ]
    return {
        "statements": statements,
        "policy_terms": [("hawkish", "hot"), ("dovish", "cold")],
    }


def test_account_features(run):
    statuses = (2, 0, -1, None, 1, -2)
    bills = (500, 3000, -100, None, 0, 100)
    payments = (250, 9000, 50, 10, 20, None)
    assert run(
        "account_features",
        card_accounts=[(1, 1000, 1, 1, 1, 35, *statuses, *bills, *payments, 0)],
    ) == approx_rows(
        (
            *(1, 2, 2, 0.0, 0, 4),
            *(0.5, 2, 0, None, 0, 0.1, 0.52, 2),
            *(0.5, 2, 0, 0, 0, 0, 2.5 / 6),
            *(700, 1866, 9330, 3500, 400, log(1001)),
            *(0, 1, 0, 0),
        )
    )


def test_account_correlations(run):
    values = [(20, 1.0, 0), (30, 3.0, 0), (40, 2.0, 0), (None, 9.0, 1)]
    accounts = [
        dict(zip(("id", "age", "limit_bal", "default_next_month"), (n, *row)))
        for n, row in enumerate(values)
    ]
    matrix = {
        row[:2]: row[2:] for row in run("account_correlations", card_accounts=accounts)
    }
    assert len(matrix) == 100
    assert [
        matrix["age", "credit_limit"],
        matrix["credit_limit", "age"],
    ] == approx_rows((3, 0.5), (3, 0.5))
    assert [matrix["age", "label"], matrix["label", "label"]] == approx_rows(
        (3, None), (4, 1)
    )
    assert matrix["age", "pay_sep"] == (0, None)


LAYOFFS = [
    ("A", None, 10, day(-40), "10%", "Retail", None, "Seed", None, "Chile"),
    ("A", None, 30, day(5), "50%", "Retail", None, None, None, "Chile"),
    ("B", None, None, day(-100), "60%", "Retail", None, "Seed", None, "Chile"),
    ("C", None, 40, None, None, "Retail", None, "Seed", None, "Chile"),
    ("No measure", None, None, day(70)),
]


def test_layoffs_report(run):
    assert run("layoffs_report", layoff_reports=LAYOFFS) == approx_rows(
        *[
            ("company", "A", 40, 0.3, 2),
            ("company", "B", None, 0.6, 1),
            ("company", "C", 40, None, 3),
        ],
        *[("country", "Chile", 80, 0.4, 1), ("industry", "Retail", 80, 0.4, 1)],
        *[
            ("month", "1", 30, 0.5, 1),
            ("month", "11", 10, 0.1, 3),
            ("month", "9", None, 0.6, 2),
        ],
        *[("stage", "Seed", 50, 0.35, 1), ("stage", None, 30, 0.5, 2)],
        *[
            ("year", "2023", 10, 0.35, 3),
            ("year", "2024", 30, 0.5, 2),
            ("year", None, 40, None, 1),
        ],
    )


def test_layoffs_running_total(run):
    expected = [(2023, 9, None, None), (2023, 11, 10, 10), (2024, 1, 30, 40)]
    assert sorted(run("layoffs_running_total", layoff_reports=LAYOFFS)) == expected


def test_sales_cleaning_summary(run):
    sales = [
        ("A", "1", "2", "2"),
        ("B", "1", "2", "5"),
        ("C", None, "3", None),
        (None, "1", "2", "2"),
        ("D", "1"),
    ]
    transactions = [("TXN_1", *sale) for sale in sales]
    assert run("sales_cleaning_summary", cafe_transactions=transactions) == [
        (5, 1, 2, 1, 1, 1, [2.0], [3.0])
    ]


def test_monthly_returns(run):
    bars = [
        make_bar_delivery("A", 0, 50.0),
        *make_bars_from_returns("A", [10, -10, 5], first_day=30),
    ]
    assert run("monthly_returns", price_bars=bars) == approx_rows(
        ("A", 2023, *[None] * 11, 0), ("A", 2024, 110, -5, *[None] * 10)
    )


def test_rebased_prices(run):
    bars = [make_bar_delivery("A", n, 10.0 * n) for n in (1, 2, 3, 4)] + [
        make_bar_delivery("B", 2, 8.0),
        make_bar_delivery("B", 4, 2.0),
    ]
    assert run(
        "rebased_prices", price_bars=bars, assets=make_assets("A", "B")
    ) == approx_rows(
        ("m", "A", day(2), 100),
        ("m", "A", day(4), 200),
        ("m", "B", day(2), 100),
        ("m", "B", day(4), 25),
    )


def test_return_correlations(run):
    bars = (
        make_bars_from_returns("A", [1, 2, 3])
        + make_bars_from_returns("B", [1, 3, 2])
        + make_bars_from_returns("FLAT", [0, 0, 0])
    )
    matrix = run(
        "return_correlations", price_bars=bars, assets=make_assets("A", "B", "FLAT")
    )
    assert [row[3:] for row in matrix] == approx_rows(
        *((3, r) for r in (1, 0.5, None, 0.5, 1, None, None, None, None))
    )


def test_beta_by_phase(run):
    benchmark_returns = [-1, -2] * 7
    bars = make_bars_from_returns("A", benchmark_returns) + make_bars_from_returns(
        "B", [3 * pct_return + 1 for pct_return in benchmark_returns]
    )
    assert run(
        "beta_by_phase", price_bars=bars, assets=make_assets("A", "B")
    ) == approx_rows(
        ("B", "A", "Markdown", 1, None, None), ("B", "A", "Transition", 13, 3, 1)
    )


def test_phase_return_boxes(run):
    bars = make_bars_from_returns("A", [4, 1, 50, 3, 2, 5])
    assert run("phase_return_boxes", price_bars=bars) == approx_rows(
        ("A", "Transition", 6, 2.25, 3.5, 4.75, 1, 5, 1)
    )


def test_phase_risk_adjusted_returns(run):
    bars = make_bars_from_returns("A", [-1, -3] * 7 + [1, 3])
    buy_and_hold_sharpe = -1.5 / sqrt(44 / 15) * sqrt(252)
    assert run("phase_risk_adjusted_returns", price_bars=bars) == approx_rows(
        ("A", "Markdown", 2, 2, sqrt(2 * 252), buy_and_hold_sharpe),
        ("A", "Transition", 14, -2, -2 * sqrt(252 * 13 / 14), buy_and_hold_sharpe),
    )


def test_stance_returns(run):
    tables = make_statements_and_terms("hot", "hot x", "hot x x x", "cold", "cold")
    bars = make_bars_from_returns("A", [0, 0, 9, 5, 3, 1, 3])
    assert run(
        "stance_returns", price_bars=bars, assets=make_assets("A"), **tables
    ) == approx_rows(
        ("m", "A", "Dovish", 2, 2, sqrt(2), None, None),
        ("m", "A", "Hawkish", 3, 17 / 3, sqrt(28 / 3), 0.08, 1),
    )


def test_return_boxes_by_stance_and_by_surprise(run):
    bars = make_bars_from_returns("A", [0, 0, 1, 2, 3, 4, 20, -7])
    tables = make_statements_and_terms(*["hot"] * 5, "cold") | {
        "price_bars": bars,
        "assets": make_assets("A"),
    }
    hawkish_stats = (5, 2, 3, 4, 1, 4, 1)
    dovish_stats = (1, *[-7] * 5, 0)
    assert run("stance_return_boxes", **tables) == approx_rows(
        ("m", "A", "Dovish", *dovish_stats), ("m", "A", "Hawkish", *hawkish_stats)
    )
    assert run("surprise_return_boxes") == approx_rows(
        ("m", "A", "Dovish Surprise", *dovish_stats),
        ("m", "A", "No Change", *hawkish_stats),
    )


def test_statement_day_sensitivity(run):
    bars = (
        make_bars_from_returns("A", [0, 0, 1, 2, 3])
        + make_bars_from_returns("B", [5, 5, 2, 6, 4])
        + make_bars_from_returns("FLAT", [0] * 5)
    )
    actual = run(
        "statement_day_sensitivity",
        price_bars=bars,
        assets=make_assets("A", "B", "FLAT"),
        **make_statements_and_terms("", "", ""),
    )
    assert actual == approx_rows(
        ("m", "B", "A", 3, 2, 1, 0.5), ("m", "FLAT", "A", 3, 0, 0, None)
    )


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def test_layoffs_shutdowns(run):
    reports = [
        ("A", "100%", 5),
        ("A", "100%", 5),
        ("B", "99.996%", nan),
        ("C", "100", 2),
        ("D", "1%", 9),
    ]
    actual = run(
        "layoffs_shutdowns",
        layoff_reports=rows_to_dicts(
            "company percentage_laid_off funds_raised", *reports
        ),
    )
    assert [(row[0], *row[-2:]) for row in actual] == [
        ("A", 5, 2),
        ("A", 5, 2),
        ("B", None, 1),
        ("C", 2, 4),
    ]


def test_layoffs_missing_fields(run):
    reports = [("A", "", None, 5), ("B", " ", "n/a"), ("C",), ("D", "Retail", "5%")]
    reports = rows_to_dicts(
        "company industry percentage_laid_off total_laid_off", *reports
    )
    actual = [row[:2] for row in run("layoffs_missing_fields", layoff_reports=reports)]
    assert actual == [
        ("no_industry", "A"),
        ("no_industry", "C"),
        ("no_measures", "B"),
        ("no_measures", "C"),
    ]


def test_layoffs_company_year_totals(run):
    reports = [
        ("A", day(1), 3),
        ("A", day(9), 4),
        ("a", day(1), 7),
        ("A", None, 9),
        (None, day(0), None, "5%"),
        ("E",),
    ]
    reports = rows_to_dicts(
        "company layoff_date total_laid_off percentage_laid_off", *reports
    )
    actual = run("layoffs_company_year_totals", layoff_reports=reports)
    assert actual == [
        ("A", 2024, 7, 3),
        ("A", None, 9, 2),
        ("a", 2024, 7, 3),
        (None, 2023, None, 1),
    ]


def test_sales_item_prices(run):
    sales = [
        ("Tea", "2"),
        ("Tea", "2"),
        ("Tea", "3"),
        ("Tea", None),
        ("Jam", "2"),
        ("ERROR", "2"),
        (None, "2"),
    ]
    assert run(
        "sales_item_prices",
        cafe_transactions=[("TXN_1", item, "1", price) for item, price in sales],
    ) == [
        ("ERROR", 2, 1, 1, 2),
        ("Jam", 2, 1, 1, 2),
        ("Tea", 2, 2, 2, 2),
        ("Tea", 3, 1, 2, 1),
        ("Tea", None, 1, 2, None),
    ]


def test_sales_rfm_segments(run):
    purchases = [
        (1, 1, "5"),
        (1, 10, "5"),
        (2, 4, "3"),
        (2, 4, "7"),
        (3, 10, "1"),
        (None, 30, "9"),
    ]
    sales = rows_to_dicts(
        "txn_id customer_id txn_date total",
        *(
            ("TXN_1", customer_id, str(day(n)), total)
            for customer_id, n, total in purchases
        ),
    )
    assert run("sales_rfm_segments", cafe_transactions=sales) == [
        (1, 0, 2, 10, 2, 4, 2, "242"),
        (2, 6, 1, 10, 1, 1, 2, "112"),
        (3, 0, 1, 1, 2, 1, 1, "211"),
    ]


def test_default_rate_by_segment(run):
    accounts = [
        (1, 2, 1, 1, 1, 1),
        (2, 2, None, 5, 0, 0),
        (3, None, None, None, 1, 0),
        (4, 2, 2, 2, 2, None),
    ]
    accounts = rows_to_dicts(
        "id pay_0 pay_2 education marriage default_next_month", *accounts
    )
    assert run("default_rate_by_segment", card_accounts=accounts) == approx_rows(
        ("all", "all", 3, 1, 1 / 3),
        *[("education", "Graduate", 1, 1, 1), ("education", "Other", 1, 0, 0)],
        *[("marriage", "Married", 2, 1, 0.5), ("marriage", "Other", 1, 0, 0)],
        *[
            ("n_late_payments", "0", 1, 0, 0),
            ("n_late_payments", "1", 1, 0, 0),
            ("n_late_payments", "2", 1, 1, 1),
        ],
        ("pay_sep", "2", 2, 1, 0.5),
    )


def test_post_event_returns(run):
    bars = [
        *(make_bar_delivery("T", n, 99 + n) for n in range(1, 12)),
        make_bar_delivery("T", 367, 150),
        make_bar_delivery("T", 368, 204),
    ]
    events = [
        (1, "T", day(1)),
        (2, "T", day(3)),
        (3, "T", day(4)),
        (4, "t", day(1)),
        (5, "T", None),
    ]
    assert run("post_event_returns", price_bars=bars, asset_events=events) == [
        (1, "T", day(1), day(1), day(367), 12, 50),
        (2, "T", day(3), day(3), day(368), 11, 100),
    ]


def test_rolling_volatility(run):
    actual = sorted(
        run(
            "rolling_volatility",
            price_bars=make_bars_from_returns("T", [1, -1] * 15 + [1]),
            assets=make_assets("T"),
        )
    )
    volatility = sqrt(30 / 29 * 252)
    assert [row[3:] for row in actual] == approx_rows(
        *[(None, volatility)] * 29, *[(volatility, volatility)] * 2
    )


def test_return_histogram(run):
    bars = make_bars_from_returns("A", [-10, 0.1, 20]) + make_bars_from_returns(
        "B", [0.1, 0.15, 5.1]
    )
    assert [
        row[1:]
        for row in sorted(
            run("return_histogram", price_bars=bars, assets=make_assets("A", "B"))
        )
    ] == approx_rows(
        ("A", 0, -0.1, 1),
        ("A", 50, 0, 1),
        ("A", 149, 0.198, 1),
        ("B", 50, 0, 2),
        ("B", 75, 0.05, 1),
    )


def test_annual_signal_means(run):
    tables = make_statements_and_terms("hot", "cold maybe maybe maybe")
    tables["statements"] += [
        (8, None, day(1), 2023, "url", None),
        (9, "m", day(1), None, "url", "hot"),
    ]
    tables["policy_terms"] += [("uncertainty", "maybe")]
    actual = run("annual_signal_means", word_valence=[("hot", 1.0)], **tables)
    assert actual == approx_rows(
        ("m", 2024, 2, 37.5, 0.125, 1.5), (None, 2023, 1, 0, 0, 0)
    )


def test_surprise_returns(run):
    market_tables = {
        "price_bars": make_bars_from_returns("T", [0, 0, 1, 2, 3, 6, 5]),
        "assets": make_assets("T"),
    }
    assert [
        row[2:]
        for row in run(
            "surprise_returns",
            **market_tables,
            **make_statements_and_terms("x", "x", "hot", "hot", "x"),
        )
    ] == approx_rows(
        ("Dovish Surprise", 1, 5, 5, 5, 5),
        ("Hawkish Surprise", 1, 3, 3, 3, 3),
        ("No Change", 3, 3, 1.5, 2, 4),
    )


def test_lagged_signal_correlation(run):
    market_tables = {
        "price_bars": make_bars_from_returns("T", [0, 0, 9, 1, 3, 2]),
        "assets": make_assets("T"),
    }
    actual = run(
        "lagged_signal_correlation",
        **market_tables,
        **make_statements_and_terms("cold", "x", "hot", "x"),
    )
    assert actual == [("m", "T", 3, 0.5, 0.6667, 0.5, 0.6667, False)]
