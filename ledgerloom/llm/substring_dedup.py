"""Deduplicate passages using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

Each corpus block is a reference for itself and all later blocks. Shuffling every block to every other block would be
quadratic, so the block index selects the *chunks* of earlier blocks that may contain a long factor, and only those
are shuffled. Each task indexes these chunks together with its own block and factorises its documents greedily from
left to right. Factors are verified by comparing words, so a hash collision never removes text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, shiftright

from ledgerloom.llm.blocks import (
    BLOCK_BYTES,
    OWNER_BITS,
    OWNER_MASK,
    MAX_DOCUMENTS,
    Block,
    BlockedCorpus,
    flatten_values,
)
from ledgerloom.llm.tasks import arrow_schema
from ledgerloom.llm.words import (
    TokenizedTexts,
    first_positions,
    to_text_array,
    concat_ranges,
)
from ledgerloom.operators.joins import fan_out

WINDOWS_PER_CHUNK = 128
CHUNKS_SCHEMA = "source long, source_id long, source_start long, excerpt string"
RESULT_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long,
    factors array<struct<start: long, stop: long, source_id: long, source_start: long>>"""


def _chunk_windows(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each text's windows into chunks, few enough to fit the owner id range. Return starts and window counts."""
    step = max(WINDOWS_PER_CHUNK, len(words.codes) // MAX_DOCUMENTS + 1)
    n_windows = np.maximum(words.counts - width + 1, 0)
    n_chunks = -(-n_windows // step)
    starts = concat_ranges(0, n_chunks) * step
    return np.repeat(words.offsets[:-1], n_chunks) + starts, np.minimum(
        np.repeat(n_windows, n_chunks) - starts, step
    )


def _fingerprints(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(block.texts)
    _, sizes = _chunk_windows(words, width)
    return words.window_hashes(words.window_starts(width), width), np.repeat(
        np.arange(len(sizes)), sizes
    )


def _distinct_sources(seen: pa.Table) -> pa.Table:
    sources = pd.unique(flatten_values(seen["sources"]))
    return pa.table(
        {"block": np.full(len(sources), seen["block"][0].as_py()), "source": sources}
    )


def _extract_excerpts(
    width: int, schema: pa.Schema, block: Block, wanted: pa.Table
) -> pa.Table:
    """Extract the text of the requested chunks from a block."""
    sources = wanted["source"].to_numpy()
    words = TokenizedTexts(block.texts)
    chunk_starts, sizes = (
        values[sources & OWNER_MASK] for values in _chunk_windows(words, width)
    )
    text_idx = words.text_numbers[chunk_starts]
    byte_starts, byte_stops = words.byte_spans()
    texts = block.texts.cast(pa.large_binary()).to_pylist()
    spans = zip(
        text_idx,
        byte_starts[chunk_starts],
        byte_stops[chunk_starts + sizes + width - 2],
    )
    excerpts = [texts[i][start:stop] for i, start, stop in spans]
    return pa.table(
        [
            sources,
            block.ids[text_idx],
            chunk_starts - words.offsets[text_idx],
            excerpts,
        ],
        schema=schema,
    )


def _match_length(codes: np.ndarray, start: int, source: int, limit: int) -> int:
    """Count consecutive matching words from two positions. The step doubles, so cost scales with the match length."""
    length, step = 0, 256
    while length < limit:
        stop = min(length + step, limit)
        mismatches = (
            codes[start + length : start + stop]
            != codes[source + length : source + stop]
        )
        if mismatches.any():
            return length + int(mismatches.argmax())
        length, step = stop, 2 * step
    return limit


def find_long_factors(
    words: TokenizedTexts, first_text: int, width: int
) -> Iterator[tuple[int, int, int]]:
    """Factorise texts from ``first_text`` onwards against all earlier words, yielding ``(start, stop, source)``.

    The index maps each window of ``width`` words to its first occurrence. Words with no earlier match are literals.
    A plain greedy parse would resume at the end of a factor and miss a duplicate that starts inside the factor and
    extends past it, so this parse resumes at the last indexed window that straddles or touches the boundary.
    """
    windows = words.window_starts(width)
    sources = windows[first_positions(words.window_hashes(windows, width))]
    has_match = (sources < windows) & (windows >= words.offsets[first_text])
    seeds = windows[has_match]
    sources = sources[has_match]
    text_ends = words.offsets[1:]
    limits = np.minimum(
        text_ends[words.text_numbers[seeds]] - seeds,
        text_ends[words.text_numbers[sources]] - sources,
    )
    index = 0
    while index < len(seeds):
        start = int(seeds[index])
        source = int(sources[index])
        stop = start + _match_length(words.codes, start, source, int(limits[index]))
        if stop - start < width:
            index += 1
            continue
        yield start, stop, source
        past_factor, past_boundary = seeds.searchsorted((stop - width, stop), "right")
        index = max(past_factor, past_boundary - 1)


def _parse_block(
    width: int, schema: pa.Schema, block: Block, pieces: pa.Table
) -> pa.Table:
    pieces = pieces.sort_by("source")
    n_chunks = len(pieces)
    words = TokenizedTexts(
        pa.concat_arrays([to_text_array(pieces["excerpt"]), block.texts])
    )
    ids = np.concatenate((pieces["source_id"].to_numpy(), block.ids))
    origins = words.offsets[:-1] - np.concatenate(
        (pieces["source_start"].to_numpy(), np.zeros_like(block.ids))
    )

    factors = [[] for _ in block.ids]
    for start, stop, source in find_long_factors(words, n_chunks, width):
        doc = words.text_numbers[start]
        ref = words.text_numbers[source]
        factors[doc - n_chunks].append(
            (start - origins[doc], stop - origins[doc], ids[ref], source - origins[ref])
        )

    word_starts = np.split(words.byte_spans()[0], words.offsets[1:-1])[n_chunks:]
    texts, n_removed = zip(
        *map(
            _cut, block.texts.cast(pa.large_binary()).to_pylist(), word_starts, factors
        )
    )
    return pa.table(
        [block.ids, texts, words.counts[n_chunks:], n_removed, factors], schema=schema
    )


def _cut(
    text: bytes, word_starts: np.ndarray, factors: list[tuple]
) -> tuple[bytes, int]:
    """Remove each factor's words and trailing whitespace. Return the remaining text and the number of words removed."""
    bounds = np.append(word_starts, len(text))
    segments = []
    byte_offset = 0
    prev_stop = 0
    n_removed = 0
    for start, stop, *_ in factors:
        segments.append(text[byte_offset : bounds[start]])
        n_removed += stop - max(start, prev_stop)
        byte_offset, prev_stop = bounds[stop], stop
    return b"".join(segments) + text[byte_offset:], n_removed


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also starts at an earlier position.

    Positions are ordered by ``doc_id``, then by offset, and duplicates are detected on the original input. Returns one
    row per document with ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``factors``: possibly
    overlapping word ranges ``(start, stop)``, each with the ``source_id`` and ``source_start`` of its earlier match.

    Null texts are treated as empty. Rows with a null id are dropped, duplicate ids keep the maximum text, and other
    columns are ignored. Empty input gives empty output. Texts are never split, so even a very long one must fit in a
    single task.
    """
    corpus = BlockedCorpus(docs, block_bytes)
    seen = corpus.seen_earlier(partial(_fingerprints, min_words))
    seen = seen.select("block", array_distinct("sources").alias("sources"))
    requests = seen.groupBy("block").applyInArrow(
        _distinct_sources, "block long, source long"
    )
    sources = (
        requests.select("source")
        .distinct()
        .withColumn("block", shiftright("source", OWNER_BITS))
    )
    chunks = corpus.map_with(
        sources,
        partial(_extract_excerpts, min_words, arrow_schema(CHUNKS_SCHEMA)),
        CHUNKS_SCHEMA,
    )
    references = fan_out(requests, chunks, ["source"], spread_by="block")
    return corpus.map_with(
        references,
        partial(_parse_block, min_words, arrow_schema(RESULT_SCHEMA)),
        RESULT_SCHEMA,
    )
