"""Words and word windows of a batch of texts as NumPy arrays, for use inside tasks."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_A = 0xBF58476D1CE4E5B9
MIX_B = 0x94D049BB133111EB


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Scramble integers, one to one, into unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN)
    for shift, factor in ((30, MIX_A), (27, MIX_B)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + size)``, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values`` between two offsets; 0 for an empty run."""
    filled = offsets[:-1] < offsets[1:]
    sums = np.add.reduceat(values, offsets[:-1][filled])
    result = np.zeros(len(filled), sums.dtype)
    result[filled] = sums
    return result


def first_positions(values: np.ndarray) -> np.ndarray:
    """For each value, the position at which it first occurs, found through a hash table."""
    codes = pd.factorize(values)[0]
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that tells for each byte value whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


def to_text_array(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Texts as one array of any size, with null as the empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and each string's offset in them."""
    strings = to_text_array(strings)
    _, offsets, data = strings.buffers()
    if len(strings) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings that lie between consecutive ``offsets`` of ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """64-bit hashes that are the same in every process: the sum of a scrambled value per place and byte."""
    data, offsets = utf8_buffers(strings)
    return hash_integers(
        segment_sums(
            hash_integers(concat_ranges(0, np.diff(offsets)) << 8 | data), offsets
        )
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class TokenizedTexts:
    """The words of some texts in one sequence. ASCII white space separates words, and null has none.

    ``codes`` points into ``vocabulary``, the distinct words; text ``i`` owns ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.texts = to_text_array(texts)
        trimmed = pc.ascii_trim_whitespace(self.texts)
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = lists.flatten().dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.counts: np.ndarray = (
            lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        self.offsets = sizes_to_offsets(self.counts)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def byte_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts and ends in the UTF-8 bytes of its own text."""
        data, text_offsets = utf8_buffers(self.texts)
        is_space = byte_lookup_table(WHITE_SPACE)[data]
        after_gap = np.concatenate(([True], is_space))
        after_gap[text_offsets] = True
        starts = (
            np.flatnonzero(after_gap[:-1] & ~is_space) - text_offsets[self.text_numbers]
        )
        return starts, starts + pc.binary_length(self.vocabulary).to_numpy()[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """The positions at which ``width`` consecutive words of one text start."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """64-bit hashes of word sequences, each from two prefix sums of a polynomial whatever its width."""
        size = len(self.codes)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            hash_strings(self.vocabulary)[self.codes] * _powers(GOLDEN, size),
            out=sums[1:],
        )
        return hash_integers(
            (sums[starts + widths] - sums[starts])
            * _powers(pow(GOLDEN, -1, 2**64), size)[starts]
        )
