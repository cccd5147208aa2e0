"""Per-block NumPy operations that prepare the input to each sort of the byte-level suffix array.

Suffixes are sampled at *anchors*: positions ``i`` where the minimum hash over ``[i, i + gap]`` falls at either end of
the range (Kempa and Kociumaka, 2019). This depends only on the next ``context`` bytes, so duplicate passages have the
same anchors, and any ``gap`` consecutive positions contain an anchor. Each sampled suffix is represented by a
*prefix* that extends to a later anchor and includes that anchor's context.
"""

from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from ledgerloom.llm.blocks import flatten_values
from ledgerloom.llm.words import GOLDEN, first_positions, hash_integers, concat_ranges

SCAN_BYTES = 2**18
UNSHARED = -1


@dataclass(frozen=True)
class SamplingParams:
    """Sampling sizes chosen so that every substring of ``min_bytes`` contains two anchors and their contexts."""

    min_bytes: int

    def __post_init__(self):
        if self.min_bytes < 4:
            raise ValueError("a repeat must have at least 4 bytes")

    @property
    def gap(self) -> int:
        return self.min_bytes // 4

    @property
    def gram(self) -> int:
        return min(8, self.gap)

    @property
    def context(self) -> int:
        return self.gap + self.gram


@dataclass(frozen=True)
class Prefixes:
    """Substrings of a block, sorted by offset ``at``, and the merged spans already confirmed as duplicates."""

    at: np.ndarray
    length: np.ndarray
    rank: np.ndarray
    span_starts: np.ndarray
    span_stops: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> "Prefixes":
        return cls(*(flatten_values(row[field.name]) for field in fields(cls)))

    def to_row(self, block_id: int, schema: pa.Schema) -> pa.Table:
        return pa.table(
            [[block_id], *([getattr(self, field.name)] for field in fields(self))],
            schema=schema,
        )

    def take(self, indexer: np.ndarray) -> "Prefixes":
        return replace(
            self,
            at=self.at[indexer],
            length=self.length[indexer],
            rank=self.rank[indexer],
        )


@dataclass(frozen=True)
class RankPairs:
    """Prefixes to be sorted by the key ``(rank, next_rank)``.

    A pair is *shared* if the total ``weight`` of its prefixes across the corpus is greater than one.
    """

    prefixes: Prefixes
    next_rank: np.ndarray
    weight: np.ndarray

    @cached_property
    def entries(self) -> np.ndarray:
        """For each prefix, the index of the first prefix in the block with the same rank pair."""
        return first_positions(
            first_positions(self.prefixes.rank) << 32 | first_positions(self.next_rank)
        )

    def distinct(self) -> list[np.ndarray]:
        """Return the entry index, both ranks and total weight of each distinct pair."""
        first_indices = np.flatnonzero(self.entries == np.arange(len(self.entries)))
        weights = np.bincount(self.entries, self.weight).astype(np.int64)
        return [
            first_indices,
            self.prefixes.rank[first_indices],
            self.next_rank[first_indices],
            weights[first_indices],
        ]

    def reranked(self, shared_entries: np.ndarray, new_ranks: np.ndarray) -> Prefixes:
        """Assign ``new_ranks`` to the prefixes whose pairs are in ``shared_entries`` and drop the rest."""
        rank_by_entry = np.full(len(self.entries), UNSHARED)
        rank_by_entry[shared_entries] = new_ranks
        rank = rank_by_entry[self.entries]
        return replace(self.prefixes, rank=rank).take(rank != UNSHARED)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_new_span = starts > np.append(-1, stops[:-1])
    return starts[is_new_span], stops[np.roll(is_new_span, -1)]


def _find_anchors(
    data: np.ndarray, sampling: SamplingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors whose context lies within ``data``, along with the hash of each context."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    ngrams = np.ndarray(len(data) - sampling.gram + 1, "<u8", padded, strides=(1,)) & (
        256**sampling.gram - 1
    )
    hashes = rolling_min = (ngrams * np.uint64(GOLDEN) >> 32).astype(np.uint32)
    width = 1
    while width <= sampling.gap:
        step = min(width, sampling.gap + 1 - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    anchors = np.flatnonzero(
        (rolling_min == hashes[: -sampling.gap])
        | (rolling_min == hashes[sampling.gap :])
    )
    ctx_hashes = hash_integers(ngrams[anchors + sampling.gap])
    for offset in range(0, sampling.gap, sampling.gram):
        ctx_hashes = hash_integers(ctx_hashes ^ ngrams[anchors + offset])
    return anchors, ctx_hashes


def shortest_prefixes(
    data: np.ndarray, offsets: np.ndarray, sampling: SamplingParams
) -> Prefixes:
    """Build the prefixes from each anchor to the next in the same text, using their hashes as initial ranks."""
    empty = np.empty(0, np.int64)
    batches = [(empty, empty.view(np.uint64))]
    for start in range(0, len(data) - sampling.context + 1, SCAN_BYTES):
        anchors, ctx_hashes = _find_anchors(
            data[start : start + SCAN_BYTES + sampling.context - 1], sampling
        )
        batches.append((start + anchors, ctx_hashes))
    anchors, ctx_hashes = map(np.concatenate, zip(*batches))
    starts = anchors[:-1]
    lengths = np.diff(anchors) + sampling.context
    hashes = hash_integers(
        ctx_hashes[:-1] ^ hash_integers(ctx_hashes[1:] ^ hash_integers(lengths))
    ).view(np.int64)
    text_stops = offsets[offsets.searchsorted(starts, "right")]
    return Prefixes(starts, lengths, hashes, empty, empty).take(
        starts + lengths <= text_stops
    )


def alone(prefixes: Prefixes) -> RankPairs:
    """Wrap prefixes as rank pairs without extending them, with a ``next_rank`` of 0 and a ``weight`` of 1."""
    return RankPairs(
        prefixes, np.zeros_like(prefixes.rank), np.ones_like(prefixes.rank)
    )


def doubled(prefixes: Prefixes, sampling: SamplingParams) -> RankPairs:
    """Extend each prefix shorter than ``min_bytes`` with the prefix at its last anchor, or drop it if there is none."""
    short = prefixes.take(prefixes.length < sampling.min_bytes)
    last_anchors = short.at + short.length - sampling.context
    successors = prefixes.take(prefixes.at.searchsorted(last_anchors, "right") - 1)
    has_successor = successors.at == last_anchors
    extended = replace(
        short, length=short.length + successors.length - sampling.context
    ).take(has_successor)
    return RankPairs(
        extended, successors.rank[has_successor], np.ones_like(extended.rank)
    )


def with_long_spans(prefixes: Prefixes, sampling: SamplingParams) -> Prefixes:
    """Merge shared prefixes of at least ``min_bytes`` into the confirmed duplicate spans."""
    long = prefixes.take(prefixes.length >= sampling.min_bytes)
    starts, stops = merge_spans(
        np.append(long.span_starts, long.at),
        np.append(long.span_stops, long.at + long.length),
    )
    return replace(prefixes, span_starts=starts, span_stops=stops)


def stretches(shortest: Prefixes, sampling: SamplingParams) -> RankPairs:
    """Build a candidate span per shared shortest prefix, covering the ``min_bytes`` windows in which it comes first.

    Windows that contain an unshared prefix cannot be duplicates and are excluded. Equal windows fall in candidates of
    equal rank, so the weights retain all candidates of a rank if any of them extends beyond the confirmed spans.
    """
    anchors = shortest.at
    next_anchors = shortest.at + shortest.length - sampling.context
    unshared = next_anchors[next_anchors != np.append(anchors[1:], -1)]
    starts = np.maximum(anchors - sampling.gap, np.append(-1, anchors[:-1])) + 1
    max_stops = (
        unshared[unshared.searchsorted(anchors, "right")]
        + sampling.gap
        + sampling.context
        - 1
    )
    stops = np.minimum(anchors + sampling.min_bytes, max_stops)
    is_confirmed = (
        stops
        <= np.append(0, shortest.span_stops)[
            shortest.span_starts.searchsorted(starts, "right")
        ]
    )
    is_long_enough = stops - starts >= sampling.min_bytes
    candidates = replace(shortest, at=starts, length=stops - starts).take(
        is_long_enough
    )
    return RankPairs(
        candidates,
        np.zeros_like(candidates.rank),
        np.where(is_confirmed[is_long_enough], 0, 2),
    )


def clip_to_texts(
    spans: Prefixes, offsets: np.ndarray, sampling: SamplingParams
) -> Prefixes:
    """Clip candidate spans to the text containing their anchor, dropping any left shorter than ``min_bytes``."""
    next_text_idx = offsets.searchsorted(spans.at + sampling.gap, "right")
    starts = np.maximum(spans.at, offsets[next_text_idx - 1])
    lengths = np.minimum(spans.at + spans.length, offsets[next_text_idx]) - starts
    return replace(spans, at=starts, length=lengths).take(lengths >= sampling.min_bytes)


def repeated_spans(
    spans: Prefixes, unique_starts: np.ndarray, sampling: SamplingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the confirmed spans with all windows in the candidate ``spans``, except those at ``unique_starts``."""
    starts = concat_ranges(spans.at, spans.length - sampling.min_bytes + 1)
    starts = np.delete(starts, starts.searchsorted(unique_starts))
    return merge_spans(
        np.append(spans.span_starts, starts),
        np.append(spans.span_stops, starts + sampling.min_bytes),
    )
