import random
from collections import Counter
from itertools import takewhile
from os.path import commonprefix

import pytest

from ledgerloom.llm.line_dedup import remove_repeated_lines
from ledgerloom.llm.suffix_array import build_suffix_array
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def brute_force_line_dedup(texts, min_lines):
    seen = set()
    for lines in (text.split("\n") for text in texts):
        removed = set()
        for pos in range(len(lines) - min_lines + 1):
            if (window := tuple(lines[pos : pos + min_lines])) in seen:
                removed.update(range(pos, pos + min_lines))
            seen.add(window)
        yield "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed
        ), sorted(removed)


def test_suffix_array_is_fully_sorted_with_exact_lcp(spark, huge):
    rng = random.Random(2)
    sequences = [
        rng.choices((1, 2, 3), (8, 2, 1), k=rng.randrange(15)) for _ in range(25)
    ] + [[1, 1, 99, 1, 2]]
    counts = Counter(symbol for symbols in sequences for symbol in symbols)
    suffixes = {
        (doc_id, pos): suffix
        for doc_id, symbols in enumerate(sequences)
        for pos in range(len(symbols))
        if (
            suffix := tuple(takewhile(lambda symbol: counts[symbol] > 1, symbols[pos:]))
        )
    }
    sorted_suffixes = sorted(set(suffixes.values()))

    suffix_array = build_suffix_array(
        make_df(spark, "doc int, symbols array<long>", enumerate(sequences)),
        doublings_per_sort=1,
    )
    entries = suffix_array.entries.sort("rank").collect()
    assert [suffixes[entry.first] for entry in entries] == sorted_suffixes
    assert [entry.lcp for entry in entries] == [
        len(commonprefix(pair)) for pair in zip([(), *sorted_suffixes], sorted_suffixes)
    ]
    suffixes_by_rank = {entry.rank: suffixes[entry.first] for entry in entries}
    assert {
        (doc_id, pos): suffixes_by_rank[rank]
        for doc_id, pos, rank in suffix_array.ranks.collect()
    } == suffixes


@pytest.mark.parametrize("min_lines", [1, 3, 20])
def test_line_dedup_matches_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    long_doc = [f"line {i}" for i in range(3000 if min_lines == 3 else 100)]
    texts = [rng.choices("abcdef", k=rng.randint(1, 12)) for _ in range(40)] + [
        ["same"] * 40,
        long_doc,
        long_doc,
    ]
    texts += [
        ["top", *long_doc[pos : pos + rng.randint(1, 40)], f"own {pos}", "a", "b"]
        for pos in range(0, 100, 5)
    ]
    rng.shuffle(texts)
    texts = list(map("\n".join, texts))
    rows = (
        remove_repeated_lines(documents(spark, enumerate(texts)), min_lines)
        .sort("doc_id")
        .collect()
    )
    actual = [
        (
            row.text,
            [pos for start, stop in row.removed_lines for pos in range(start, stop)],
        )
        for row in rows
    ]
    assert actual == list(brute_force_line_dedup(texts, min_lines))
    assert all(
        span.stop < next_span.start
        for row in rows
        for span, next_span in zip(row.removed_lines, row.removed_lines[1:])
    )


def test_handles_blank_lines_nulls_and_duplicate_rows(spark):
    rows_without_runs = [
        (None, "a\nb"),
        (1, "p\nq"),
        (1, "p\nq"),
        (4, "a \nb"),
        *enumerate(EDGE_CASE_TEXTS * 2, 10),
    ]
    docs = documents(
        spark, [*rows_without_runs, (2, "x\n\na\n \nb\n\ny"), (3, "p\nq"), (3, "p\nq")]
    )
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    expected_multiline = [(2, "x\n\n\ny"), (3, ""), (3, "")]
    single_line_overrides = {
        4: "a ",
        19: "\n\n",
        **dict.fromkeys(range(23, 29), ""),
        29: "\n\n",
    }
    expected_single_line = [
        (doc_id, single_line_overrides.get(doc_id, text))
        for doc_id, text in rows_without_runs
    ]
    assert collect_sorted_tuples(result.select("doc_id", "text")) == sorted(
        [*expected_single_line, *expected_multiline], key=repr
    )
    multiline_result = remove_repeated_lines(docs, min_lines=2)
    assert collect_sorted_tuples(multiline_result.select("doc_id", "text")) == sorted(
        [*rows_without_runs, *expected_multiline], key=repr
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0
