import random
import re
from collections import Counter
from hashlib import sha256
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.llm import queries, sampled_suffixes, suffix_dedup
from ledgerloom.llm.blocks import BlockedCorpus
from ledgerloom.llm.interim import ScopedCheckpoint
from ledgerloom.llm.sampled_suffixes import SamplingParams, shortest_prefixes
from ledgerloom.llm.suffix_dedup import remove_repeated_bytes
from ledgerloom.llm.words import utf8_buffers
from ledgerloom.sources.workspace import checkpoint, get_shared_dir
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
)


def brute_force_suffix_dedup(rows, width):
    """Map each document ID to its size in bytes, removed ranges and retained bytes."""
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    counts = Counter(
        data[pos : pos + width]
        for data in encoded_texts.values()
        for pos in range(len(data) - width + 1)
    )
    expected = {}
    for doc_id, data in encoded_texts.items():
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1):
            if counts[data[pos : pos + width]] > 1:
                removal_mask[pos : pos + width] = b"x" * width
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        expected[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            retained,
        )
    return expected


def found(spark, rows, *settings):
    result = remove_repeated_bytes(documents(spark, rows), *settings).collect()
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in result)
    assert all(row.text == row.kept.decode(errors="replace") for row in result)
    return {
        row.doc_id: (row.n_bytes, [tuple(span) for span in row.removed], row.kept)
        for row in result
    }


def make_corpus_with_duplicates(rng, width):
    """Generate exact duplicates, near duplicates, periodic texts and excerpts of every length around the threshold."""
    originals = [random_words(rng, rng.randint(1, 2 * width)) for _ in range(25)]
    texts = [" ".join(words) for words in originals + rng.choices(originals, k=4)]
    texts += [
        " ".join(apply_random_edits(rng, words + ["end"] * 3, 3))
        for words in rng.choices(originals, k=12)
    ]
    source = " ".join(random_words(rng, 30 * width))
    for length in [*range(width - 3, width + 4)] * 4 + [
        *range(width, 3 * width, max(width // 10, 1))
    ]:
        start = rng.randrange(len(source) - length)
        texts.append(
            "#" * rng.randint(0, 1)
            + source[start : start + length]
            + "!" * rng.randint(0, 1)
        )
    periodic = [
        "a" * width,
        "b" * (width + 1),
        "cd" * width,
        "😀" * width,
        f"x{'efg' * 2 * width}y",
    ]
    return list(enumerate([*texts, source, *periodic, *EDGE_CASE_TEXTS], start=-5))


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(200, 2**20), (200, 3000), (37, 500), (4, 200)]
)
def test_suffix_dedup_matches_brute_force(spark, width, block_bytes):
    rows = make_corpus_with_duplicates(random.Random(width + block_bytes), width)
    assert found(spark, rows, width, block_bytes) == brute_force_suffix_dedup(
        rows, width
    )


def test_handles_binary_alphabet_with_many_sort_partitions(spark, huge):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 300))))
        for doc_id in range(60)
    ]
    assert found(spark, rows, 17, 700) == brute_force_suffix_dedup(rows, 17)


def test_matches_do_not_cross_document_boundaries(spark):
    text = " ".join(f"word{i}" for i in range(45))
    result = found(spark, [(1, text[:150]), (2, text[150:]), (3, text)])
    assert [spans for _, spans, _ in result.values()] == [[], [], []]


def test_drops_null_ids_and_deduplicates_by_id(spark):
    text = " ".join(f"word{i}" for i in range(60))
    assert found(spark, [(None, text), (1, text), (1, text), (1, "a"), (2, None)]) == {
        1: (len(text), [], text.encode()),
        2: (0, [], b""),
    }
    assert found(spark, []) == {}


def test_handles_text_exceeding_block_and_scan_sizes(spark):
    text = " ".join(random_words(random.Random(1), 120_000))
    scan_boundary = sampled_suffixes.SCAN_BYTES
    rows = [
        (1, text + text[:999]),
        (
            2,
            text.encode()[scan_boundary - 130 : scan_boundary + 130].decode(
                errors="ignore"
            ),
        ),
    ]
    assert found(spark, rows, 200, 10_000) == brute_force_suffix_dedup(rows, 200)


def test_prefix_doubling_alone_finds_interior_of_long_duplicate(spark):
    rng = random.Random(5)
    sampling = SamplingParams(200)
    passage = " ".join(random_words(rng, 1000))
    rows = [
        (doc_id, " ".join([*random_words(rng, 100), passage, *random_words(rng, 100)]))
        for doc_id in range(3)
    ]
    with suffix_dedup._find_span_boundaries(
        BlockedCorpus(documents(spark, rows)), sampling
    ) as boundaries_df:
        (block,) = boundaries_df.collect()
    assert len(block.span_starts) == 3
    assert (
        np.subtract(block.span_stops, block.span_starts) > len(passage.encode()) - 250
    ).all()


@given(st.text("ab ", min_size=40, max_size=200), st.integers(4, 40))
def test_every_window_contains_context_independent_sampled_prefixes(text, width):
    def sample_prefixes(substring, offset):
        prefixes = shortest_prefixes(
            *utf8_buffers(pa.array([substring])), SamplingParams(width)
        )
        return set(zip(prefixes.at + offset, prefixes.length, prefixes.rank))

    all_prefixes = sample_prefixes(text, 0)
    for start in range(0, len(text) - width + 1, 7):
        window_prefixes = {
            (pos, length, rank)
            for pos, length, rank in all_prefixes
            if start <= pos <= start + width - length
        }
        assert window_prefixes and window_prefixes == sample_prefixes(
            text[start : start + width], start
        )


def test_scoped_checkpoint_deletes_only_its_own_directory(spark):
    checkpointed_df = checkpoint(spark.range(5))
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    with ScopedCheckpoint(checkpointed_df) as scoped_df:
        (scoped_dir,) = set(shared_dir.iterdir()) - existing_paths
        assert scoped_df.count() == 5
    assert not scoped_dir.exists() and checkpointed_df.count() == 5


def test_report_hashes_retained_bytes(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = zip(
        *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in brute_force_suffix_dedup(
            rows, 200
        ).items()
    ]
    assert sorted(queries.repeated_byte_removal(spark, data_dir).collect()) == sorted(
        expected
    )
