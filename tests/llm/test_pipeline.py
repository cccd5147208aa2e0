"""Corpus pipeline tests. The corpus and its toxic keyword are synthetic."""

import random
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ledgerloom.llm.queries import repeated_line_removal
from ledgerloom.llm.tables import SCHEMAS, read_corpus_table
from tests.building import make_arrow_table, collect_sorted_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, random_words

TOXIC_DOC_IDS = set(range(0, 100, 5))
WITH_FOOTER, FOOTER_ONLY, NEAR_COPY, QUOTING, NULL, EMPTY, LONG = range(100, 107)


def write_source_tables(output_dir, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(9)
    footer = "all rights kept\nwrite to us"
    *texts, unique_text, benchmark_text = (
        " ".join(random_words(rng, 80)) for _ in range(102)
    )
    texts = [
        f"grox {text} grox grox" if doc_id in TOXIC_DOC_IDS else text
        for doc_id, text in enumerate(texts)
    ]
    texts[1] += f"\n{footer}"
    texts += [
        f"{unique_text}\n{footer}",
        footer,
        f"{texts[2]} more",
        f"see {benchmark_text}",
        None,
        "",
        " ".join(random_words(rng, 30_000)),
    ]
    doc_rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in enumerate(texts)
        if text != ""
    ]
    doc_rows += [(EMPTY, "", "en", None, 0), doc_rows[3]]
    labels = [(doc_id, 1, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(80)]
    return write_source_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=doc_rows,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )


def test_each_stage_drops_expected_documents_and_preserves_columns(
    spark, data_dir, tmp_path
):
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumns(
        {
            name: lit(name)
            for name in (*CONFLICTING_COLUMNS, "toxicity", "removed_lines", "tokens")
        }
    )
    columns = docs.columns
    remaining_ids = set(range(LONG + 1))
    dropped_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        for row in docs.collect():
            assert row.n_chars == (None if row.text is None else len(row.text)) and row[
                5:
            ] == tuple(columns[5:])
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in docs.select("doc_id").collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [
        TOXIC_DOC_IDS,
        {FOOTER_ONLY},
        {NEAR_COPY},
        {QUOTING},
        set(),
    ]
    assert docs.count() == len(remaining_ids)
    assert {row.doc_id for row in docs.filter("n_tokens = 0").collect()} == {
        NULL,
        EMPTY,
    }


def test_single_duplicate_line_is_removed_and_reported(spark, tmp_path):
    texts = [
        "a\nall rights kept\nb",
        "c\nall rights kept\nd",
        "all rights kept",
        "e\nf\ne",
    ]
    expected_texts = [texts[0], "c\nd", "", "e\nf"]
    data_dir = write_source_tables(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
        ],
    )

    deduped_df = corpus_pipeline.cut_repeated_lines(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    assert {row.doc_id: (row.text, row.n_chars) for row in deduped_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in enumerate(expected_texts) if text
    }
    report = repeated_line_removal(spark, data_dir).sort("doc_id").collect()
    assert [row.n_removed for row in report] == [0, 1, 1, 1]
    assert [row.kept_sha256 for row in report] == [
        sha256(text.encode()).hexdigest() for text in expected_texts
    ]


def test_each_stage_handles_null_and_duplicate_ids(spark, data_dir):
    rows = [
        (None, "shared"),
        (1, "shared\nown"),
        (1, "shared\nown"),
        (2, "lesser"),
        (2, "more"),
        (3, None),
    ]
    after_line_dedup = [(None, "shared"), (1, "own"), (1, "own"), *rows[3:]]
    after_near_dedup = [(1, "shared\nown"), (2, "more"), (3, None)]
    docs = documents(spark, rows)
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, [rows, after_line_dedup, after_near_dedup, rows]
    ):
        assert collect_sorted_tuples(
            stage(spark, docs, data_dir).select("doc_id", "text")
        ) == sorted(expected, key=repr)
    assert collect_sorted_tuples(
        corpus_pipeline.tokenize(spark, docs, data_dir).select("doc_id")
    ) == collect_sorted_tuples(docs.select("doc_id"))


def test_multiline_near_duplicate_is_dropped_or_reduced_to_unique_lines(
    spark, data_dir
):
    rng = random.Random(4)
    *lines, unique_line = (" ".join(random_words(rng, 20)) for _ in range(21))
    docs = documents(
        spark,
        [
            (1, "\n".join(lines)),
            (2, "\n".join([*lines[:10], unique_line, *lines[11:]])),
        ],
    )
    assert collect_sorted_tuples(
        corpus_pipeline.keep_one_per_group(spark, docs, data_dir).select("doc_id")
    ) == [(1,)]
    assert (
        corpus_pipeline.cut_repeated_lines(spark, docs, data_dir)
        .filter("doc_id = 2")
        .first()
        .text
        == unique_line
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_source_tables(tmp_path, documents=[], labels=[], benchmark=[])
    )
    assert result.collect() == [] and "token_ids" in result.columns
