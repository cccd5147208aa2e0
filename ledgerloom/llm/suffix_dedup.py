"""Remove all occurrences of long repeated substrings, using a suffix array built by distributed prefix doubling.

1. Sample suffixes by content, about one in 25 at the default threshold (see ``sampled_suffixes``).
2. Sort positions by the pair (own rank, rank at an offset), doubling the offset in each round. A pair's position in
   the sort order becomes its new rank (Manber and Myers, 1993). A suffix drops out once it is unique or its shared
   prefix has passed the threshold, in which case that prefix is recorded as a span to remove.
3. Refine the span boundaries, which start out at sampled positions. Each substring that crosses a boundary is
   compared with those of equally ranked suffixes, which makes the result byte-exact.

Pairs are deduplicated within each block, so even a passage shared by all documents adds one row per block to a sort.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    substring,
    xxhash64,
)

from ledgerloom.llm import sampled_suffixes as sampled
from ledgerloom.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, flatten_values
from ledgerloom.llm.expressions import SPANS_TYPE, total_span_length
from ledgerloom.llm.interim import ScopedCheckpoint, checkpoint_and_release
from ledgerloom.llm.sampled_suffixes import RankPairs, Prefixes, SamplingParams
from ledgerloom.llm.tasks import arrow_schema, make_arrow_udf
from ledgerloom.llm.words import (
    binary_array,
    sizes_to_offsets,
    segment_sums,
    utf8_buffers,
)

PREFIXES_SCHEMA = """
    block long, at array<int>, length array<int>, rank array<long>, span_starts array<int>, span_stops array<int>"""
PAIRS_SCHEMA = "block long, entry int, own_rank long, next_rank long, weight long"
SEGMENTS_SCHEMA = "block long, at int, rank long, bytes binary"
RESULT_SCHEMA = f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"


def _sample_block(
    sampling: SamplingParams, schema: pa.Schema, block: Block
) -> pa.Table:
    return sampled.shortest_prefixes(*utf8_buffers(block.texts), sampling).to_row(
        block.number, schema
    )


def _rank_shared_pairs(pairs: DataFrame) -> DataFrame:
    """Sort the pairs and rank each repeated pair by its first position in the sort order."""
    sorted_pairs = pairs.orderBy("own_rank", "next_rank").withColumn(
        "place", monotonically_increasing_id()
    )
    pair_window = Window.partitionBy("own_rank", "next_rank")
    ranked = sorted_pairs.withColumns(
        {
            "rank": F.min("place").over(pair_window),
            "weight": F.sum("weight").over(pair_window),
        }
    )
    return ranked.filter("weight > 1").select("block", "entry", "rank")


def _rerank(
    blocks: DataFrame,
    pair_up: Callable[[Prefixes], RankPairs],
    settle: Callable[[Prefixes], Prefixes] = lambda x: x,
) -> ScopedCheckpoint:
    """Rerank each block's prefixes with one global sort, keeping those whose rank pair is repeated."""
    pair_schema = arrow_schema(PAIRS_SCHEMA)
    block_schema = arrow_schema(PREFIXES_SCHEMA)

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            columns = pair_up(Prefixes.of(row)).distinct()
            yield pa.record_batch(
                [pa.repeat(row["block"][0], len(columns[0])), *columns],
                schema=pair_schema,
            )

    def apply_ranks(row: pa.Table, shared_ranks: pa.Table) -> pa.Table:
        prefixes = pair_up(Prefixes.of(row)).reranked(
            shared_ranks["entry"].to_numpy(), shared_ranks["rank"].to_numpy()
        )
        return settle(prefixes).to_row(row["block"][0].as_py(), block_schema)

    with ScopedCheckpoint(
        _rank_shared_pairs(blocks.mapInArrow(emit_pairs, PAIRS_SCHEMA))
    ) as ranks:
        return ScopedCheckpoint(
            blocks.groupBy("block")
            .cogroup(ranks.groupBy("block"))
            .applyInArrow(apply_ranks, PREFIXES_SCHEMA)
        )


def _sampled_spans(initial_prefixes: DataFrame, sampling: SamplingParams) -> DataFrame:
    """Double the prefixes until each is unique or past the threshold, and return the repeated spans per block."""
    double_prefixes = partial(
        _rerank,
        pair_up=partial(sampled.doubled, sampling=sampling),
        settle=partial(sampled.with_long_spans, sampling=sampling),
    )
    current = double_prefixes(initial_prefixes)
    while True:
        with current as blocks:
            if not blocks.agg(F.min(array_min("length")) < sampling.min_bytes).first()[
                0
            ]:
                return checkpoint_and_release(
                    blocks.select("block", "span_starts", "span_stops")
                )
            current = double_prefixes(blocks)


def _find_span_boundaries(
    corpus: BlockedCorpus, sampling: SamplingParams
) -> ScopedCheckpoint:
    """Return each block's sampled spans and the boundary segments that determine how far the repeats extend."""
    with ScopedCheckpoint(
        corpus.map(
            partial(_sample_block, sampling, arrow_schema(PREFIXES_SCHEMA)),
            PREFIXES_SCHEMA,
        )
    ) as hashed:
        ranked = _rerank(hashed, sampled.alone)
    with ranked as prefixes:
        with_spans = prefixes.drop("span_starts", "span_stops").join(
            _sampled_spans(prefixes, sampling), "block"
        )
        return _rerank(with_spans, partial(sampled.stretches, sampling=sampling))


def _read_segments(
    sampling: SamplingParams, schema: pa.Schema, block: Block, notes: pa.Table
) -> pa.Table:
    data, offsets = utf8_buffers(block.texts)
    segments = sampled.clip_to_texts(Prefixes.of(notes), offsets, sampling)
    contents = [
        data[start : start + length].tobytes()
        for start, length in zip(segments.at.tolist(), segments.length.tolist())
    ]
    return pa.table(
        [np.full(len(contents), block.number), segments.at, segments.rank, contents],
        schema=schema,
    )


def _find_unique_substrings(segment_counts: DataFrame, width: int) -> DataFrame:
    """Return the ``block`` and offset ``at`` of each ``width``-byte substring that occurs once across the segments."""
    substrings = segment_counts.withColumn(
        "shift", explode(sequence(lit(0), F.length("bytes") - width))
    )
    substring_counts = substrings.groupBy(
        "rank", xxhash64(substring("bytes", col("shift") + 1, width))
    ).agg(
        F.sum("n").alias("n"),
        F.min("block").alias("block"),
        F.min(col("at") + col("shift")).alias("at"),
    )
    return substring_counts.filter("n = 1").select("block", "at")


def _with_unique_starts(
    corpus: BlockedCorpus, boundaries: DataFrame, sampling: SamplingParams
) -> DataFrame:
    """Add ``lone_starts``, the start offsets of each block's unique boundary substrings.

    Positions are only needed where the count is one, which avoids joining counts back on hot keys.
    """
    segments = corpus.map_with(
        boundaries,
        partial(_read_segments, sampling, arrow_schema(SEGMENTS_SCHEMA)),
        SEGMENTS_SCHEMA,
    )
    aggregations = (
        count("*").alias("n"),
        F.min("block").alias("block"),
        F.min("at").alias("at"),
    )
    with ScopedCheckpoint(
        segments.groupBy("rank", "bytes").agg(*aggregations)
    ) as segment_counts:
        unique_by_block = _find_unique_substrings(
            segment_counts, sampling.min_bytes
        ).groupBy("block")
        starts = unique_by_block.agg(collect_list("at").alias("lone_starts"))
        return checkpoint_and_release(boundaries.join(starts, "block", "left"))


def _deduplicate_block(
    sampling: SamplingParams, schema: pa.Schema, block: Block, notes: pa.Table
) -> pa.Table:
    data, offsets = utf8_buffers(block.texts)
    segments = sampled.clip_to_texts(Prefixes.of(notes), offsets, sampling)
    span_bounds = np.column_stack(
        sampled.repeated_spans(segments, flatten_values(notes["lone_starts"]), sampling)
    ).ravel()
    # Bytes between adjacent split points belong to one text and are either all removed or all kept.
    splits = np.union1d(span_bounds, offsets)
    is_removed = span_bounds.searchsorted(splits[:-1], "right") % 2 == 1
    sizes = np.diff(splits)
    text_splits = splits.searchsorted(offsets)
    starts = (splits[:-1] - np.repeat(offsets[:-1], np.diff(text_splits)))[is_removed]
    spans = pa.StructArray.from_arrays(
        [starts, starts + sizes[is_removed]], ["start", "stop"]
    )
    removed = pa.ListArray.from_arrays(
        sizes_to_offsets(segment_sums(is_removed.astype(np.int64), text_splits)), spans
    )
    kept = binary_array(
        data[np.repeat(~is_removed, sizes)],
        sizes_to_offsets(segment_sums(sizes * ~is_removed, text_splits)),
    )
    return pa.table([block.ids, np.diff(offsets), removed, kept], schema=schema)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. Matches are evaluated on the original input. They may overlap or
    lie in the same document, but never cross document boundaries. Returns one row per document with ``doc_id``,
    ``n_bytes``, ``n_removed``, the maximal ``removed`` byte ranges, the ``kept`` bytes, and their decoded ``text``,
    in which partial characters are replaced with U+FFFD. Substrings are compared by 64-bit hash, so a false positive
    requires a collision between otherwise equal candidates.

    Null text is treated as empty, and empty input returns no rows. Rows with a null id are dropped, duplicate ids are
    merged by taking the maximum text, and other columns are ignored. ``block_bytes`` controls task size and never
    affects the result; a longer text is processed in a single task and needs a few times its size in memory.
    """
    sampling = SamplingParams(min_bytes)
    corpus = BlockedCorpus(docs, block_bytes)
    with _find_span_boundaries(corpus, sampling) as boundaries:
        span_metadata = _with_unique_starts(corpus, boundaries, sampling)
    deduped = corpus.map_with(
        span_metadata,
        partial(_deduplicate_block, sampling, arrow_schema(RESULT_SCHEMA)),
        RESULT_SCHEMA,
    )
    text = make_valid_utf8(col("kept").cast("string")).alias("text")
    return deduped.select(
        "doc_id",
        "n_bytes",
        total_span_length(col("removed")).alias("n_removed"),
        "removed",
        "kept",
        text,
    )


def _decode_complete_characters(kept: pa.Array, removed: pa.Array) -> pa.Array:
    """Decode each retained segment separately, so that two partial characters cannot combine into a new one."""
    texts = []
    for data, spans in zip(kept.to_pylist(), removed.to_pylist()):
        splits, n_removed = [0], 0
        for span in spans:
            splits.append(span["start"] - n_removed)
            n_removed += span["stop"] - span["start"]
        texts.append(
            "".join(
                data[start:stop].decode(errors="ignore")
                for start, stop in pairwise([*splits, len(data)])
            )
        )
    return pa.array(texts, pa.string())


def cut_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Build the training corpus by applying ``remove_repeated_bytes`` to ``docs``, preserving all columns.

    A character is dropped if any of its bytes is removed, and ``n_chars`` is recomputed if present. Documents reduced
    to whitespace are dropped; those that were already null or blank are kept, with null converted to an empty string.
    Rows with a null id are dropped, and rows sharing an id all get the deduplicated version of their maximum text.
    Empty input returns no rows.
    """
    decoded = make_arrow_udf(docs.sparkSession, _decode_complete_characters, "string")(
        "kept", "removed"
    )
    deduped = remove_repeated_bytes(docs, min_bytes, block_bytes).select(
        "doc_id", "n_removed", decoded.alias("text")
    )
    retained = deduped.filter((col("n_removed") == 0) | col("text").rlike(r"\S")).drop(
        "n_removed"
    )
    result = (
        docs.drop("text")
        .join(retained, "doc_id")
        .select(*(f"`{name}`" for name in docs.columns))
    )
    return (
        result.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else result
    )
