"""Test queries with no SQL definition on the sample tables, using brute-force references or documented error bounds."""

import html
import re
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from ledgerloom.catalog import QUERIES
from ledgerloom.plans.policy.corpus import RELEASE_PATH
from ledgerloom.sources.tables import table_path

HIDDEN_HTML_PATTERN = re.compile(
    r"<!--.*?-->|<script.*?</script>|<style.*?</style>", re.IGNORECASE | re.DOTALL
)
TAG_PATTERN = re.compile(r"""<[a-zA-Z/!](?:"[^"]*"|'[^']*'|[^>])*>""")
CONTAINER_PATTERNS = {
    "column": r"""class=["'][^"']*col-xs-12[^"']*col-sm-8""",
    "article": r"""(?i:id)=["']?article["'>]""",
    "release_info": r"""class=["'](?:[^"']* )?release-info[ "']""",
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir).collect()


@pytest.fixture(scope="module")
def table(data_dir):
    return lambda name: pd.read_parquet(table_path(data_dir, name))


def as_pandas(rows):
    return pd.DataFrame(row.asDict() for row in rows)


def pieces(markup):
    return [
        fragment
        for text in TAG_PATTERN.split(markup)
        if (fragment := html.unescape(text).strip())
    ]


def reference_extract_body(page, unknown_layout_length=5000):
    """Return the layout name and body text, assuming each div is a direct child of a div or the body, as in the samples."""
    page = HIDDEN_HTML_PATTERN.sub("<br>", page)
    divs = list(re.finditer(r"<(/?)div\b[^>]*>", page, re.IGNORECASE))
    depths = np.cumsum([-1 if div[1] else 1 for div in divs])
    for layout, pattern in CONTAINER_PATTERNS.items():
        for index, div in enumerate(divs):
            if re.search(pattern, div[0]):
                end_offsets = [
                    tag.start()
                    for tag, depth in zip(divs[index:], depths[index:])
                    if depth < depths[index]
                ]
                return layout, " ".join(
                    pieces(page[div.end() : end_offsets[0] if end_offsets else None])
                )
    return "page", " ".join(pieces(page))[:unknown_layout_length]


def reference_extract_links(pages):
    for page in (
        pages[pages.index_year.between(2015, 2024)].dropna(subset="html").itertuples()
    ):
        for href, inner_html in re.findall(
            r"""(?is)\shref=["']?([^"'>]*)["']?>(.*?)</a>""",
            HIDDEN_HTML_PATTERN.sub("", page.html),
        ):
            text = "".join(pieces(inner_html)).lower()
            base_url = "/".join(page.url.split("/")[:3])
            if RELEASE_PATH in href and (
                "statement" in text or "press release" in text
            ):
                yield page.url, page.index_year, page.market, base_url * href.startswith(
                    "/"
                ) + html.unescape(
                    href
                ), text


def test_page_bodies_match_reference(run, table):
    pages = table("crawled_pages").dropna(subset="html")
    expected = [
        (url, *reference_extract_body(page)) for url, page in zip(pages.url, pages.html)
    ]
    assert sorted(run("page_bodies")) == sorted(expected)


def test_statement_links_match_reference(run, table):
    assert Counter(run("statement_links")) == Counter(
        reference_extract_links(table("crawled_pages"))
    )


def test_corpus_ingest_matches_reference(run, table):
    html_by_url = table("crawled_pages").set_index("url").html.dropna()
    expected = Counter()
    for _, year, market, url, _ in reference_extract_links(table("crawled_pages")):
        date_match = re.search(r"monetary(\d{8})", url)
        try:
            stmt_date = date_match and date.fromisoformat(date_match[1])
        except ValueError:
            continue
        if url in html_by_url:
            expected[
                market,
                stmt_date,
                year,
                url,
                reference_extract_body(html_by_url[url])[1],
            ] += 1
    assert Counter(run("corpus_ingest")) == expected


def test_streaming_corpus_refresh_matches_reference(run, table):
    html_by_url = dict(zip(table("crawled_pages").url, table("crawled_pages").html))
    links = sorted(
        reference_extract_links(table("crawled_pages")),
        key=lambda link: (link[1], link[0]),
        reverse=True,
    )
    first_links = {url: (market, year) for _, year, market, url, _ in links}
    link_counts = Counter(link[3] for link in links)
    expected = []
    for url, first_link in first_links.items():
        date_match = re.search(r"monetary(\d{8})", url)
        status = "collected"
        try:
            stmt_date = date_match and date.fromisoformat(date_match[1])
        except ValueError:
            stmt_date, status = None, "bad_date"
        status = (
            "waiting"
            if url not in html_by_url
            else "failed" if html_by_url[url] is None else status
        )
        body = (
            reference_extract_body(html_by_url[url], None)
            if status == "collected"
            else (None, None)
        )
        expected.append((url, *first_link, stmt_date, link_counts[url], status, *body))
    assert sorted(run("stream_corpus_refresh")) == sorted(expected)


def test_scorecard_matches_joined_component_reports(run):
    reports = [
        as_pandas(run(name))
        for name in (
            "statement_signals",
            "statement_sentiment",
            "statement_tone_scores",
        )
    ]
    expected = (
        reports[0].merge(reports[1]).merge(reports[2]).set_index("doc_id").sort_index()
    )
    pd.testing.assert_frame_equal(
        as_pandas(run("statement_scorecard")).set_index("doc_id").sort_index(), expected
    )


def test_approx_distinct_counts_are_within_tolerance(run, table):
    exact = (
        table("cafe_transactions")
        .fillna({"item": "(none)"})
        .groupby("item")[["txn_id", "customer_id"]]
        .nunique()
    )
    estimates = {
        "(none)" if row.item is None else row.item: row[2:]
        for row in run("approx_sales_distinct_counts")
    }
    errors = (exact - np.array([estimates[item] for item in exact.index])).abs()
    relative_errors = (errors / exact).where(errors > 2, 0).to_numpy()
    assert (
        len(estimates) == len(exact)
        and relative_errors.max() < 0.15
        and (relative_errors < 0.05).mean() > 0.95
    )


def test_approx_quartiles_are_within_tolerance(run, table):
    accounts = table("card_accounts")
    for name, n, *estimates in run("approx_account_quartiles"):
        values = accounts[name].dropna()
        assert n == len(values)
        for quantile, estimate in zip([0.25, 0.5, 0.75], estimates):
            assert (
                (values < estimate).sum() - 1 - n / 1000
                <= quantile * n
                <= (values <= estimate).sum() + 1 + n / 1000
            )


def test_approx_roc_auc_is_within_tolerance(run):
    exact = {row.model: row.roc_auc for row in run("score_ranking_metrics")}
    assert {
        row.model: row.approx_auc for row in run("approx_score_auc")
    } == pytest.approx(exact, abs=0.0012)


def test_stratified_split_holds_out_20_percent_and_balances_class_weights(run):
    rows = as_pandas(run("stratified_split"))
    assert (
        rows[rows.split == "test"]
        .groupby("label")
        .size()
        .equals(rows.groupby("label").size().add(2) // 5)
    )
    weights = (
        rows[rows.split == "train"]
        .groupby("label")[["balanced_weight", "boost_weight"]]
        .sum()
    )
    assert weights.loc[0].tolist() == pytest.approx(weights.loc[1].tolist())


def test_tone_classifier_beats_majority_class_baseline(run):
    held_out = [row for row in run("tone_classifier") if row.split == "test"]
    majority_count = max(Counter(row.tone for row in held_out).values())
    assert sum(
        row.predicted == row.tone for row in held_out
    ) > majority_count + 0.2 * len(held_out)


def test_tone_correlation_screen_matches_pandas(run):
    events = as_pandas(run("event_window_returns")).merge(
        as_pandas(run("statement_tone_scores"))
    )
    events_by_ticker = dict(iter(events.groupby("ticker")))
    screen = run("tone_correlation_screen")
    assert {row.signal for row in screen} == {"p_positive", "p_negative"}
    for row in screen:
        pairs = events_by_ticker[row.ticker][[row.signal, row.horizon]].dropna()
        expected = len(pairs), pairs.corr().iat[0, 1], pairs.rank().corr().iat[0, 1]
        np.testing.assert_allclose(
            np.array([row.n, row.pearson_r, row.spearman_r], float), expected, atol=1e-4
        )
    all_signal_rows = [row[:-1] for row in run("all_signal_correlation_screen")]
    assert sorted(all_signal_rows) == sorted(screen + run("correlation_screen"))
