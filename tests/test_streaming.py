"""Streaming tests that stop each stream between batches, replay a batch to simulate a crash, and resume."""

from math import sin
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.plans.market.bars import deduplicate_bars, filter_traded_bars
from ledgerloom.plans.market.indicators import latest_indicators
from ledgerloom.sources.store import StoredTable
from ledgerloom.streaming import jobs
from ledgerloom.streaming.arrivals import FileStreamSource
from ledgerloom.streaming.bars import (
    COLUMNS,
    process_bar_batch,
    indicator_snapshots_table,
)
from ledgerloom.streaming.sales import process_sales_batch, daily_revenue_table
from ledgerloom.streaming.statements import (
    start_statement_signals_stream,
    read_statement_signals,
)
from tests.building import (
    KEYWORDS,
    column,
    day,
    make_bar_delivery,
    make_df,
    write_source_table,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_table
from tests.test_policy import make_index_page, release_page


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the first batch is written but before it is committed to the checkpoint."""
    commit_files = list(output_dir.glob("**/progress/**/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


def test_statements_are_stored_exactly_once(spark, tmp_path):
    data_dir = write_source_table(tmp_path / "in", "policy_terms", [("hawkish", "hot")])

    def ingest(file_name, *rows):
        landing_dir = write_source_table(
            tmp_path / "landing",
            "statements",
            [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
            file_name,
        )
        return jobs.follow_statements(
            spark, landing_dir, data_dir, str(tmp_path / "out")
        )

    assert column(ingest("first", (1, "hot"), (2, None)).rows, "stance", "doc_id") == [
        "Hawkish",
        "Neutral",
    ]
    delete_last_commit(tmp_path / "out")
    resumed = ingest("second", (3, "hot"))
    assert column(resumed.rows, "doc_id", "doc_id") == [1, 2, 3]
    assert resumed.report == {"last_batch": 1}


def test_polling_stream_ingests_new_files_while_running(spark, tmp_path):
    landing_dir = write_source_table(
        tmp_path / "landing", "statements", [{"doc_id": 1}], "first"
    )
    source = FileStreamSource(landing_dir, poll_every="100 milliseconds")
    query = start_statement_signals_stream(
        spark, source, KEYWORDS, str(tmp_path / "out")
    )
    try:
        query.processAllAvailable()
        write_source_table(tmp_path, "statements", [{"doc_id": 2}], "second")
        (tmp_path / "second.parquet").rename(tmp_path / "landing/second.parquet")
        # Wait twice: the first call may return based on a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert column(
        read_statement_signals(spark, str(tmp_path / "out")), "doc_id", "doc_id"
    ) == [1, 2]


def test_late_restated_and_withdrawn_bars_update_snapshot(spark, tmp_path):
    def ingest(file_name, *rows):
        landing_dir = write_source_table(
            tmp_path / "landing", "price_bars", rows, file_name
        )
        snapshots_df = jobs.follow_bars(spark, landing_dir, str(tmp_path / "out")).rows
        return collect_sorted_tuples(
            snapshots_df.select("ticker", "n_bars", "close", "drawdown")
        )

    first = ingest(
        "first",
        make_bar_delivery("A", 5, 75.0, late=1),
        make_bar_delivery("GONE", 1, 1.0),
        make_bar_delivery("QUIET", 1, 2.0),
    )
    assert first == [("A", 1, 75.0, 0.0), ("GONE", 1, 1.0, 0.0), ("QUIET", 1, 2.0, 0.0)]
    delete_last_commit(tmp_path / "out")
    late_bar = make_bar_delivery("A", 1, 100.0, late=90)
    stale_bar = make_bar_delivery("A", 5, 9.0)
    withdrawn_bar = make_bar_delivery("GONE", 1, 0, late=3)
    second = ingest("second", late_bar, stale_bar, withdrawn_bar)
    assert second == [("A", 2, 75.0, -25.0), ("QUIET", 1, 2.0, 0.0)]


def test_sales_stream_deduplicates_and_includes_late_records(spark, tmp_path):
    def ingest(file_name, *rows):
        landing_dir = write_source_table(
            tmp_path / "landing", "cafe_transactions", rows, file_name
        )
        return collect_sorted_tuples(
            jobs.follow_sales(spark, landing_dir, str(tmp_path / "out")).rows
        )

    sale = ("TXN_1", "Tea", "2", "1.5", None, None, None, "2024-01-02", None)
    near_duplicate = (*sale[:5], "", *sale[6:])
    late_sale = ("TXN_2", "ERROR", "x", "1", "4", None, None, "2022-12-31", 7)
    assert ingest("first", sale, sale, (*sale[:7], "UNKNOWN", None)) == [
        (day(2), "Tea", 1, 2, 3.0)
    ]
    delete_last_commit(tmp_path / "out")
    assert ingest("second", sale, near_duplicate, late_sale) == [
        (day(-365), None, 1, 0, 4.0),
        (day(2), "Tea", 2, 4, 6.0),
    ]
    assert not list((tmp_path / "out").glob("progress/*/state"))


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of every StoredTable read during a test."""
    input_files, original_read = [], StoredTable.read

    def read_spy(table, parts=None):
        df = original_read(table, parts)
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(StoredTable, "read", read_spy)
    return input_files


def test_bar_history_is_read_only_when_settled_day_is_updated(
    spark, tmp_path, files_read
):
    all_deliveries = []

    def batch_reads_history(*rows):
        files_read.clear()
        all_deliveries.extend(rows)
        process_bar_batch(make_df(spark, "price_bars", rows), str(tmp_path))
        expected_df = latest_indicators(
            filter_traded_bars(
                deduplicate_bars(make_df(spark, "price_bars", all_deliveries))
            )
        ).select(*COLUMNS)
        assert_same_table(
            indicator_snapshots_table(spark, str(tmp_path)).read().toArrow(),
            expected_df.toArrow(),
        )
        return any("/deliveries/" in path for path in files_read)

    def make_bars(ticker, day_numbers):
        return [
            make_bar_delivery(ticker, n, 100 + 30 * sin(n / 40) + n % 7, n % 5 or None)
            for n in day_numbers
        ]

    batch_reads_history(*make_bars("A", range(400)), *make_bars("B", range(30)))
    assert not batch_reads_history(
        *make_bars("A", [400, 401]),
        make_bar_delivery("A", 390, 55.0, late=11),
        *make_bars("NEW", [401]),
    )
    assert not batch_reads_history(
        *make_bars("A", range(402, 700)), *make_bars("B", [699])
    )
    assert not batch_reads_history(make_bar_delivery("B", 699, None, late=1))
    assert batch_reads_history(
        make_bar_delivery("A", 3, 900.0, late=800), *make_bars("NEW", [700])
    )


def test_sales_batch_reads_and_rewrites_only_affected_month_partition(
    spark, tmp_path, files_read
):
    def process_batch(*dates):
        rows = [("TXN_1", "Tea", "2", "1.5", None, None, None, date) for date in dates]
        process_sales_batch(make_df(spark, "cafe_transactions", rows), str(tmp_path))

    process_batch("2023-05-05", "2024-01-01", "2024-01-02")
    files_read.clear()
    process_batch("2024-01-02", "2024-01-03")
    process_batch("undated")
    assert {path.split("/")[-2] for path in files_read} == {f"part={2024 * 12}"}
    assert column(daily_revenue_table(spark, str(tmp_path)).read(), "n_rows") == [
        1,
        1,
        1,
        1,
    ]


def test_pages_join_to_links_regardless_of_arrival_order(spark, tmp_path):
    def ingest(file_name, *pages):
        landing_dir = write_source_table(
            tmp_path / "landing", "crawled_pages", pages, file_name
        )
        rows = jobs.follow_pages(
            spark, landing_dir, str(tmp_path / "out")
        ).rows.collect()
        return {row.url.rpartition("monetary")[2]: row[1:] for row in rows}

    long_text = "x" * 20_000
    first = ingest(
        "first",
        make_index_page(2021, "later", "20240101", "20240101"),
        release_page("-early", long_text),
    )
    assert first == {"20240101": ("later", 2021, day(1), 2, "waiting", None, None)}
    delete_last_commit(tmp_path / "out")
    index_pages = make_index_page(
        2020, "m", "20240101", "-early", "20240230", "-failed"
    ), make_index_page(1999, "old", "-early")
    releases = {
        "20240101": "<div id=article>Held.",
        "20240230": "x",
        "-failed": None,
        "-unlinked": "x",
    }
    assert ingest(
        "second", *index_pages, *map(release_page, releases, releases.values())
    ) == {
        "20240101": ("m", 2020, day(1), 3, "collected", "article", "Held."),
        "-early": ("m", 2020, None, 1, "collected", "page", long_text),
        "20240230": ("m", 2020, None, 1, "bad_date", None, None),
        "-failed": ("m", 2020, None, 1, "failed", None, None),
    }


def test_new_page_does_not_rewrite_existing_page_text(spark, tmp_path):
    def ingest(file_name, *pages):
        return jobs.follow_pages(
            spark,
            write_source_table(tmp_path / "landing", "crawled_pages", pages, file_name),
            str(tmp_path / "out"),
        )

    ingest(
        "first",
        make_index_page(2024, "m", "20240101", "20240102"),
        release_page("20240101", "Rates were held."),
    )
    pages_df = ingest(
        "second",
        release_page("20240102", "Rates were cut."),
        release_page("20240101", None),
    ).rows
    assert column(pages_df, "text", "url") == ["Rates were held.", "Rates were cut."]
    contents = [
        str(pq.ParquetFile(path).read().to_pylist())
        for path in (tmp_path / "out").rglob("*.parquet")
    ]
    assert [
        sum(text in content for content in contents)
        for text in ("were held", "were cut")
    ] == [1, 1]
