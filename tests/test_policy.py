"""All pages, URLs and statements in these tests are synthetic."""

from datetime import date
from math import sqrt
from random import Random

import pytest

from ledgerloom.definitions import read_sql_definition
from ledgerloom.functions.markup import Container
from ledgerloom.operators.sentiment import score_sentences
from ledgerloom.operators.tone import PretrainedToneModel
from ledgerloom.plans.policy import corpus, events, jobs, signals
from ledgerloom.plans.policy.wording import TextRules
from tests import awkward
from tests.building import (
    KEYWORDS,
    column,
    day,
    make_bar_delivery,
    make_df,
    write_source_table,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_table, connect, run_sql

SITE = "https://bank.example"


def make_statements_df(spark, *texts):
    return make_df(
        spark,
        "statements",
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )


def make_index_page(year, market, *names):
    anchors = "".join(
        f'<a href="{corpus.RELEASE_PATH}{name}">Statement</a>' for name in names
    )
    return (f"{SITE}/{market}/{year}.htm", anchors, year, market)


def release_page(name, html):
    return (f"{SITE}{corpus.RELEASE_PATH}{name}", html, None, None)


def test_keyword_signals_match_expected_values(spark):
    cleaned_df = signals.clean_statements(
        make_statements_df(spark, "We hike rates amid doubts.", None)
    )
    signals_df = signals.with_keyword_signals(cleaned_df, KEYWORDS).drop(
        *cleaned_df.columns
    )
    empty_row, scored_row = collect_sorted_tuples(signals_df)
    assert scored_row == (5, 1, 2, 2, 20.0, 40.0, -20.0, 1, 0, 0, 0, 0, "Dovish")
    assert empty_row == (*[0] * 12, "Neutral")


def test_stance_audit_compares_substring_and_whole_word_matching(spark):
    statements_df = make_statements_df(
        spark, "A late note.", "We ate.", "The boom abated, then deflated."
    )
    assert collect_sorted_tuples(
        signals.compare_stance_by_match_mode(statements_df, KEYWORDS)
    ) == [
        (None, "Dovish", "Dovish", 1),
        (None, "Dovish", "Hawkish", 1),
        (None, "Dovish", "Neutral", 1),
    ]


def test_long_text_is_not_truncated(spark):
    text = (
        "Voting against " + "x " * 200_000 + "\n\n" + "word " * 300_000 + "boom runoff"
    )
    row = signals.with_keyword_signals(
        signals.clean_statements(make_statements_df(spark, text)), KEYWORDS
    ).first()
    assert (row.word_count, row.hawk_count, row.mentions_qt) == (300_002, 1, 1)


def test_intensifiers_and_negators_apply_only_within_scope(spark):
    valence_sums = {
        "good": 2,
        "very bad": -1.293,
        "very much good": 2,
        "not no very good": 2.293 * -0.74,
        "not one two three good": 2,
        "isn't good, bad": 1,
        "": 0,
    }
    lexicon_df = make_df(spark, "word_valence", [("good", 2.0), ("bad", -1.0)])
    polarities_df = score_sentences(
        make_df(spark, "id int, text string", enumerate(valence_sums)),
        lexicon_df,
        "id",
        "text",
    )
    assert column(polarities_df, "polarity", "id") == [
        round(s / sqrt(s * s + 15), 4) for s in valence_sums.values()
    ]


def test_event_window_returns_match_expected_values(spark):
    closes = zip([1, 2, 3, 5, 6], [100.0, 102.0, 104.0, 106.0, 108.0])
    bars_df = make_df(
        spark, "price_bars", [make_bar_delivery("A", *bar) for bar in closes]
    )
    statements_df = make_df(spark, "statements", [(n, "m", day(n)) for n in (3, 4, 7)])
    (event,) = events.with_event_returns(
        statements_df, bars_df, make_df(spark, "assets", [("A", "A", "m")])
    ).collect()
    assert (event.doc_id, event.anchor_date) == (4, day(5))
    assert (event.day0_ret, event.fwd_ret, event.pre_ret) == pytest.approx(
        (200 / 104, 200 / 106, 6.0)
    )


def test_surprise_must_strictly_exceed_sigma(spark):
    scores = {"clear": [0, 0, 3, 3, 0], "on_the_edge": [0.1, 0.4, 0.1, 0.1]}
    rows = [
        (n, market, day(1), score)
        for market, history in scores.items()
        for n, score in enumerate(history)
    ]
    schema = "doc_id int, market string, stmt_date date, net_hawk_score double"
    surprises_df = events.with_surprises(make_df(spark, schema, rows))
    actual = collect_sorted_tuples(
        surprises_df.where("surprise_type != 'No Change'").select(
            "market", "doc_id", "surprise_type"
        )
    )
    assert actual == [("clear", 2, "Hawkish Surprise"), ("clear", 4, "Dovish Surprise")]


def test_extracts_only_links_matching_release_path_and_anchor_text(spark):
    path = corpus.RELEASE_PATH
    html = f"""<a href="{path}1">Press RELEASE</a> <a href="http://other.example{path}2">A statement</a>
        <a href="{path}3">Minutes</a> <a href="{path.upper()}4">Statement</a> <a href="/about">Statement</a>"""
    pages = [
        (f"{SITE}:8443/a?b", html, 2024, "m"),
        (f"{SITE}/old", html, 2014, "m"),
        (f"{SITE}/empty", "", 2020, "m"),
    ]
    links_df = corpus.statement_links(
        corpus.filter_index_pages(make_df(spark, "crawled_pages", pages))
    ).select("url", "link_text")
    assert collect_sorted_tuples(links_df) == [
        (f"http://other.example{path}2", "a statement"),
        (f"{SITE}:8443{path}1", "press release"),
    ]


def test_truncation_is_opt_in_and_applies_only_to_unknown_layouts(spark):
    text = "\U0001f4c8" * 6000
    pages_df = make_df(
        spark,
        "crawled_pages",
        [("a", f"<div id=article>{text}"), ("b", text), ("c", None)],
    )
    truncating_rules = corpus.SiteRules(unknown_layout_length=5000)
    assert column(corpus.page_bodies(pages_df, truncating_rules), "text", "url") == [
        text,
        text[:5000],
    ]
    assert column(corpus.page_bodies(pages_df), "text", "url") == [text, text]


def test_ingestion_keeps_full_text_and_stores_truncated_corpus_separately(
    spark, tmp_path
):
    pages = [
        make_index_page(2020, "m", "long", "long"),
        release_page("long", "x" * 20_000),
    ]
    job_dirs = write_source_table(tmp_path / "in", "crawled_pages", pages), str(
        tmp_path / "out"
    )
    truncated_result = jobs.ingest_corpus(
        spark, *job_dirs, site=corpus.SiteRules(unknown_layout_length=7)
    )
    full_result = jobs.ingest_corpus(spark, *job_dirs)
    assert (
        column(truncated_result.rows, "text"),
        truncated_result.report["cut_pages"],
    ) == (["x" * 7] * 2, 1)
    assert (column(full_result.rows, "text"), full_result.report["cut_pages"]) == (
        ["x" * 20_000] * 2,
        0,
    )


def test_resolves_links_with_custom_site_rules(spark):
    site_rules = corpus.SiteRules(
        "/beschluss/",
        ["Zins (neu)"],
        r"/(\d{8})$",
        [Container("main", "main", "lang", "de")],
    )
    index_page = (
        f"{SITE}/",
        '<a href="/beschluss/20240102">ZINS (NEU)</a><a href="/beschluss/x">Statement</a>',
        2024,
        "m",
    )
    pages_df = make_df(
        spark,
        "crawled_pages",
        [index_page, (f"{SITE}/beschluss/20240102", "Menu<main lang=de>Text</main>")],
    )
    resolved_df = corpus.resolve_statement_links(pages_df, site=site_rules)
    assert collect_sorted_tuples(
        resolved_df.select("stmt_date", "text", "problem")
    ) == [(day(2), "Text", None)]


def test_ingestion_accounts_for_every_link_and_reuses_stored_corpus(spark, tmp_path):
    pages = [
        make_index_page(
            2020,
            "m",
            "20191231a",
            "20191231a",
            "-undated",
            "20200230a",
            "-failed",
            "-dead",
        ),
        (f"{SITE}/m/2021.htm", None, 2021, "m"),
        *map(
            release_page,
            ["20191231a", "-undated", "20200230a", "-failed"],
            ["<p>Held.", "", "<p>Never.", None],
        ),
    ]
    data_dir = write_source_table(tmp_path / "in", "crawled_pages", pages)
    output_dir = str(tmp_path / "out")
    first_run = jobs.ingest_corpus(spark, data_dir, output_dir)
    assert collect_sorted_tuples(first_run.rows.drop("url")) == [
        ("m", None, 2020, ""),
        *[("m", date(2019, 12, 31), 2020, "Held.")] * 2,
    ]
    problem_counts = dict.fromkeys(
        ["impossible_date", "page_failed", "dead_link", "index_failed"], 1
    )
    assert first_run.report == {
        "statements": 3,
        "cut_pages": 0,
        "problems": problem_counts,
    }
    assert collect_sorted_tuples(
        jobs.ingest_corpus(spark, str(tmp_path / "gone"), output_dir).rows
    ) == collect_sorted_tuples(first_run.rows)
    assert jobs.ingest_corpus(spark, data_dir, output_dir, 2021, 2022).rows.count() == 0


def test_end_to_end_study_matches_top_correlation_screen_rows(spark, tmp_path):
    data_dir = awkward.write_edge_case_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    rng = Random(4)
    texts = {n: " ".join(rng.sample(awkward.SENTENCES[:5], 3)) for n in range(-30, 20)}
    releases = [
        (day(n // 2), f"{day(n // 2):%Y%m%d}-{n}", text) for n, text in texts.items()
    ]
    linked_releases = [*releases, *releases[:5]]
    index_page = make_index_page(2024, "big", *(name for _, name, _ in linked_releases))
    write_source_table(
        tmp_path / "in",
        "crawled_pages",
        [index_page, *(release_page(name, text) for _, name, text in releases)],
    )
    reference_corpus = [
        (n, "big", stmt_date, 2024, name, text)
        for n, (stmt_date, name, text) in enumerate(linked_releases)
    ]
    write_source_table(tmp_path / "in", "statements", reference_corpus)

    study = jobs.study_statements(spark, data_dir, output_dir)
    expected_sql = f"""
        SELECT market, (row_number() OVER (ORDER BY abs(pearson_r) DESC, ticker, signal, horizon))::INT AS place,
               * EXCLUDE (market)
        FROM ({read_sql_definition("correlation_screen")}) QUALIFY place <= 15"""
    assert_same_table(study.rows.toArrow(), run_sql(connect(data_dir), expected_sql))
    assert study.report == {
        "statements": 55,
        "cut_pages": 0,
        "problems": {},
        "with_market_data": 55,
    }


def test_tone_classifier_trains_and_scores_statements(spark, tmp_path):
    rng = Random(6)
    words_by_tone = {
        "positive": ["gain", "boom", "hope"],
        "negative": ["loss", "slump", "fear"],
        "neutral": ["table", "desk"],
    }
    filler = [a + b for a in "abcdefgh" for b in "aeiou"]
    passages = [
        (
            " ".join(rng.choices(words_by_tone[tone], k=2) + rng.choices(filler, k=4)),
            tone,
        )
        for tone in [*words_by_tone] * 150
    ]
    invalid_passages = [
        (None, "positive"),
        ("", "neutral"),
        ("gain", None),
        ("gain", "Positive"),
    ]
    edge_cases = [*passages[:60], *invalid_passages, ("123", "neutral")]
    write_source_table(
        tmp_path / "in",
        "tone_passages",
        [(n, *passage) for n, passage in enumerate(passages + edge_cases)],
    )
    texts = ["gain boom " * 500, "slump " * 20, "table " * 401, "too short", None]
    data_dir = write_source_table(
        tmp_path / "in",
        "statements",
        [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )

    predictions = (
        jobs.train_tone_model(spark, data_dir, str(tmp_path / "out"))
        .rows.toPandas()
        .sort_values("passage_id")
    )
    held_out = predictions[predictions.split == "test"]
    assert len(predictions) == 511 and 0.12 < len(held_out) / len(predictions) < 0.28
    assert predictions.split[:60].tolist() == predictions.split[450:510].tolist()
    assert (held_out.predicted == held_out.tone).mean() > 0.9
    assert (
        predictions.p_positive + predictions.p_negative + predictions.p_neutral
    ).tolist() == pytest.approx([1] * 511)

    tones_df = jobs.score_tones(spark, data_dir, str(tmp_path / "out")).rows
    assert column(tones_df, "tone_stance", "doc_id") == [
        "Hawkish",
        "Dovish",
        "Neutral",
        None,
        None,
    ]
    assert column(tones_df, "n_chunks", "doc_id") == [3, 1, 1, 0, 0]


def test_skips_chunks_that_fail_inference(spark):
    def load_model():
        scores = {
            "up": [0.6, 0.2, 0.2],
            "down": [0.2, 0.6, 0.2],
            "void": [float("nan")] * 3,
        }
        return lambda texts: [scores[text.split()[0]] for text in texts]

    statements_df = make_statements_df(
        spark,
        "up " * 400 + "unknown " * 400 + "down " * 30,
        "unknown " * 30,
        "void " * 30,
    ).coalesce(1)
    assert collect_sorted_tuples(
        signals.compute_tone_scores(
            signals.clean_statements(statements_df), PretrainedToneModel(load_model)
        )
    ) == [
        (0, 3, 0.4, 0.4, 0.2, 1, "Hawkish"),
        (1, 1, None, None, None, 1, None),
        (2, 1, None, None, None, 1, None),
    ]


def test_tone_job_reports_failed_chunks_and_raises_if_all_fail(
    spark, tmp_path, monkeypatch
):
    def run_scoring_job(*texts):
        data_dir = write_source_table(
            tmp_path,
            "statements",
            [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
        )
        return jobs.score_tones(spark, data_dir, str(tmp_path / "out")).report

    model = PretrainedToneModel(
        lambda: lambda texts: [{"up": [1, 0, 0]}[text[:2]] for text in texts]
    )
    monkeypatch.setattr(jobs, "tone_model", lambda *_: model)
    with pytest.raises(RuntimeError, match="none of 2 chunks"):
        run_scoring_job("no " * 500)
    assert not (tmp_path / "out").exists()
    assert {"chunks": 3, "failed_chunks": 2}.items() <= run_scoring_job(
        "no " * 500, "up " * 30
    ).items()
    assert run_scoring_job(None)["chunks"] == 0


def test_signal_drivers_are_ranked_by_absolute_contribution(spark):
    text = "Boom! Nothing here. We ate and ate? BOOM. A boom, we ate"
    scored_df = signals.with_keyword_signals(
        signals.clean_statements(make_statements_df(spark, text, None, "Quiet.")),
        KEYWORDS,
    )
    assert collect_sorted_tuples(signals.rank_signal_drivers(scored_df, KEYWORDS)) == [
        (0, 1, "Boom!", 1, 0, 100 / 12, 2, "Neutral"),
        (0, 3, "We ate and ate?", 0, 2, -200 / 12, 1, "Neutral"),
        (0, 4, "BOOM.", 1, 0, 100 / 12, 3, "Neutral"),
        (0, 5, "A boom, we ate", 1, 1, 0.0, 4, "Neutral"),
    ]


def test_scorecard_without_tone_applies_custom_rules(spark, tmp_path):
    rows = [
        (1, "m", day(9), 2024, "u", "DRAFT A good boom."),
        (2, None, day(3), None, "u", None),
    ]
    rules = TextRules(boilerplate=["draft"], mentions={"mentions_boom": ["bo+m"]})
    lexicon_df = make_df(spark, "word_valence", [("good", 1.0)])
    job_dirs = write_source_table(tmp_path, "statements", rows), str(tmp_path / "out")
    scorecard = jobs.build_scorecard(
        spark, *job_dirs, tone=False, rules=rules, keywords=KEYWORDS, lexicon=lexicon_df
    )
    assert [row[5:] for row in collect_sorted_tuples(scorecard.rows)] == [
        (
            "A good boom.",
            3,
            1,
            0,
            0,
            33.3333,
            0,
            33.3333,
            1,
            "Hawkish",
            1,
            0.25,
            0,
            0.25,
            0.25,
            1,
            0,
        ),
        ("", *[0] * 8, "Neutral", 1, *[0] * 6),
    ]
    assert (
        column(scorecard.head(1), "doc_id"),
        column(scorecard.tail(1), "doc_id"),
    ) == ([2], [1])


def test_screen_uses_five_signals_for_stored_scorecard_without_tone(spark, tmp_path):
    data_dir = awkward.write_edge_case_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    jobs.build_scorecard(spark, data_dir, output_dir, tone=False)
    screen = jobs.screen_signals(spark, data_dir, output_dir)
    expected_sql = f"""
        SELECT *, (row_number() OVER (PARTITION BY market ORDER BY abs(pearson_r) DESC, ticker, signal, horizon))::INT
            AS place
        FROM ({read_sql_definition("correlation_screen")})"""
    assert_same_table(screen.rows.toArrow(), run_sql(connect(data_dir), expected_sql))
    matched_docs_sql = (
        f"SELECT DISTINCT doc_id FROM ({read_sql_definition('event_window_returns')})"
    )
    assert screen.report["with_market_data"] == len(
        run_sql(connect(data_dir), matched_docs_sql)
    )
