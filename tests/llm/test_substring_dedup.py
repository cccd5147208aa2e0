import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import blocks
from ledgerloom.llm.substring_dedup import find_long_factors, remove_repeated_passages
from ledgerloom.llm.words import TokenizedTexts
from tests.building import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    words_of,
)


def expected_removed_positions(texts, width):
    seen = set()
    for words in map(words_of, texts):
        removed = set()
        for pos in range(len(words) - width + 1):
            if (ngram := tuple(words[pos : pos + width])) in seen:
                removed.update(range(pos, pos + width))
            seen.add(ngram)
        yield removed


@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=25).map(" ".join), max_size=6),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=300)
def test_long_factors_exactly_cover_repeated_ngrams(texts, width):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    covered = {
        pos
        for start, stop, _ in find_long_factors(tokenized, 0, width)
        for pos in range(start, stop)
    }
    assert covered == {
        offset + pos
        for offset, removed in zip(
            tokenized.offsets, expected_removed_positions(texts, width)
        )
        for pos in removed
    }


@pytest.mark.parametrize(
    ("block_bytes", "max_broadcast"), [(2**22, 1000), (3_000, 1000), (3_000, 2)]
)
def test_passage_dedup_matches_brute_force(
    spark, monkeypatch, block_bytes, max_broadcast
):
    monkeypatch.setattr(blocks, "MAX_BROADCAST_BLOCKS", max_broadcast)
    rng = random.Random(3)
    long_doc = random_words(rng, 20_000)
    shared_passage = random_words(rng, 20)
    texts = [
        apply_random_edits(rng, long_doc[pos : pos + 300], 6)
        for pos in range(0, 3000, 100)
    ] + [long_doc, long_doc, ["la"] * 500]
    texts += [
        random_words(rng, 5) + shared_passage[: rng.choice((19, 20))] + ["end"]
        for _ in range(40)
    ]
    rng.shuffle(texts)
    texts = [
        rng.choice((" ", "\n", " \t")).join(words) for words in texts
    ] + EDGE_CASE_TEXTS

    rows = sorted(
        remove_repeated_passages(
            documents(spark, enumerate(texts)), block_bytes=block_bytes
        ).collect()
    )
    words_by_doc = list(map(words_of, texts))
    for row, words, removed in zip(
        rows, words_by_doc, expected_removed_positions(texts, 20), strict=True
    ):
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert words_of(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        for start, stop, source_id, source_start in row.factors:
            assert (source_id, source_start) < (row.doc_id, start)
            assert (
                words[start:stop]
                == words_by_doc[source_id][source_start : source_start + stop - start]
            )


def test_removes_duplicate_across_factor_boundary_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, "b c d"),
        (3, "x\n\ta b c d  y"),
        (3, "x\n\ta b c d  y"),
        (None, "a b c"),
        (4, None),
    ]
    result = remove_repeated_passages(documents(spark, rows), min_words=3).select(
        "doc_id", "text", "n_removed"
    )
    assert collect_sorted_tuples(result) == [
        (1, "a b c", 0),
        (2, "b c d", 0),
        (3, "x\n\ty", 4),
        (4, "", 0),
    ]


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
