import random
import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.fill_in_middle import (
    FimSettings,
    scatter_indices,
    restore_text,
    with_fill_in_middle,
)
from tests.building import column, make_df
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents


def reference_fill_in_middle(doc_id, text, settings=FimSettings()):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"{settings.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or draws[2] % 100 >= settings.percent
    ):
        return text, "plain", len(units), None, None
    start, stop = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:stop])
    suffix = "".join(units[stop:])
    if draws[3] % 100 < settings.suffix_first_percent:
        return (
            f"<S>{suffix}<P>{prefix}<M>{middle}",
            "spm",
            len(units),
            len(prefix),
            len(middle),
        )
    return (
        f"<P>{prefix}<S>{suffix}<M>{middle}",
        "psm",
        len(units),
        len(prefix),
        len(middle),
    )


def test_scatter_indices_offsets_each_byte_from_its_segment_start():
    assert scatter_indices(
        np.array([2, 0, 1, 3, 0]), np.array([7, 20, 0, 3, 9])
    ).tolist() == [7, 8, 0, 3, 4, 5]


@pytest.mark.parametrize(
    "settings",
    [FimSettings(), FimSettings(seed=7, percent=100, suffix_first_percent=50)],
)
def test_examples_match_reference_and_round_trip(spark, settings):
    rng = random.Random(2)
    fragments = [
        "<",
        ">",
        "P",
        "S",
        "M",
        "<P",
        "M>",
        "word",
        " ",
        "é",
        "😀",
        "\n",
        "\x00",
        "7",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, "a <S> b", "long é " * 700_000], start=-9
        ),
        (None, "no id"),
        (-9, texts[0]),
    ]
    docs = with_fill_in_middle(documents(spark, rows), settings)
    result = docs.withColumn(
        "back", restore_text(spark, "example.text", "example.form")
    ).collect()
    assert len(result) == len(rows) and {row.example.form for row in result} == {
        "plain",
        "psm",
        "spm",
    }
    for row in result:
        assert tuple(row.example) == reference_fill_in_middle(
            row.doc_id, row.text, settings
        )
        assert row.back == (row.text or "")
        assert [row[name] for name in CONFLICTING_COLUMNS] == list(CONFLICTING_COLUMNS)


def test_restore_text_returns_null_on_format_mismatch(spark):
    cases = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<P>a<S>c<M>b", "spm", None),
        ("<P>a<S>c<M>b", "plain", "<P>a<S>c<M>b"),
        ("<S><P><M>", "spm", ""),
        ("x<P>a<S>c<M>b", "psm", None),
        ("<P>a<S>c<M>b<M>", "psm", None),
        ("<P>a<S>c<M", "psm", None),
        (">", "plain", ">"),
        ("<S>c<P>a<M>b", "other", None),
        ("a", None, None),
        (None, "plain", None),
    ]
    df = make_df(
        spark,
        "number int, text string, form string",
        [(i, *case[:2]) for i, case in enumerate(cases)],
    )
    restored_df = df.coalesce(1).withColumn("back", restore_text(spark, "text", "form"))
    assert column(restored_df, "back", "number") == [case[2] for case in cases]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, "a")]])
def test_handles_empty_and_minimal_input(spark, rows):
    docs = with_fill_in_middle(documents(spark, rows), name="row")
    result = docs.select(
        "doc_id", "row", restore_text(spark, "row.text", "row.form")
    ).collect()
    assert sorted(result) == [
        (doc_id, reference_fill_in_middle(doc_id, text), text or "")
        for doc_id, text in rows
    ]


def test_report_hashes_each_example_and_source_document(spark, data_root):
    data_dir, expected = f"{data_root}/sf0.01", []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        output, form, n_units, *lengths = reference_fill_in_middle(
            row["doc_id"], row["text"]
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (output, row["text"] or "")
        ]
        expected.append((row["doc_id"], n_units, form, *lengths, *digests))
    assert sorted(queries.fill_in_middle_examples(spark, data_dir).collect()) == sorted(
        expected
    )
