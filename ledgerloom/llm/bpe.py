"""Byte-pair encoding and decoding using a tokenizer file from the ``tokenizers`` library.

The file's normaliser and pre-tokenizer split a word into pieces. Merging is implemented here, with a priority queue
of merge ranks over a doubly linked list of symbols. A task encodes each distinct word in a batch once and keeps
bounded LRU caches of words and pieces.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Tokenizer

from ledgerloom.llm.tasks import make_arrow_udf
from ledgerloom.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)
from ledgerloom.sources.files import HadoopFolder

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
WORD_CACHE_SIZE = 200_000
MAX_CACHED_WORD_LENGTH = 40
POSITION_BITS = 32
GONE = -1

# The usual pre-tokenizer pattern and normaliser for tokenizers with an end-of-word suffix.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALISER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
END_OF_LATIN = 0x250


def default_tokenizer_path() -> str:
    """Return the URI of ``DEFAULT_TOKENIZER_FILE`` in the local directory ``$TOKENIZER_DIR``."""
    return "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges in ``O(n log n)``, lowest rank first and leftmost first on ties.

    ``ranks[a][b]`` is the rank of the pair ``a, b``, and ``merged_ids[rank]`` is the resulting symbol.
    ``ranks[TOMBSTONE]`` must be empty. Each heap entry packs a rank and a position into one integer.
    Deletion is lazy: an entry whose pair has since changed is skipped when popped.
    """
    symbols = [GONE, *symbols, GONE]
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols) - 1))
    heap = [
        ranks[a][b] << POSITION_BITS | pos
        for pos, (a, b) in enumerate(pairwise(symbols))
        if b in ranks[a]
    ]
    heapify(heap)
    while heap:
        rank, pos = divmod(heappop(heap), 1 << POSITION_BITS)
        second_pos = next_pos[pos]
        if ranks[symbols[pos]].get(symbols[second_pos]) != rank:
            continue
        symbol = symbols[pos] = merged_ids[rank]
        symbols[second_pos] = GONE
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := ranks[symbols[left]].get(symbol)) is not None:
            heappush(heap, rank << POSITION_BITS | left)
        if (rank := ranks[symbol].get(symbols[right])) is not None:
            heappush(heap, rank << POSITION_BITS | pos)
    return [symbol for symbol in symbols if symbol != GONE]


def _build_latin_pretokenizer(
    config: dict, tokenizer: Tokenizer
) -> Callable[[str], list[str] | None]:
    """Build a fast-path pre-tokenizer for the most common words: Latin letters with optional trailing punctuation.

    The returned function gives ``None`` for any other word. Under ``WORD_PATTERN`` the letters and the punctuation
    each form one piece, and these letters are normalised independently. A lookup table can therefore replace the
    file's normaliser and pre-tokenizer, which cost more per word than merging does.
    """
    patterns = [
        step["pattern"]
        for step in config["pre_tokenizer"].get("pretokenizers", ())
        if "pattern" in step
    ]
    if patterns != [{"Regex": WORD_PATTERN}] or config["normalizer"] != WORD_NORMALISER:
        return lambda word: None
    letters = "".join(filter(str.isalpha, map(chr, range(END_OF_LATIN))))
    splits = {
        char: tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(char)
        )
        for char in letters
    }
    char_map = {
        ord(char): pieces[0][0] for char, pieces in splits.items() if len(pieces) == 1
    }
    if char_map[ord("a")] != "a":
        return lambda word: None
    match_word = re.compile(
        f"([{''.join(map(chr, char_map))}]+)([{re.escape(punctuation)}]*)"
    ).fullmatch

    def pre_tokenize(word: str) -> list[str] | None:
        if match := match_word(word):
            head, tail = match.groups()
            head = head.lower() if head.isascii() else head.translate(char_map)
            return [head, tail] if tail else [head]
        return None

    return pre_tokenize


class WordEncoder:
    """Encodes one word at a time into 32-bit token ids, packed as bytes."""

    def __init__(self, config: dict, special_tokens: bool):
        model = config["model"]
        self._ids = model["vocab"]
        self._word_end = model["end_of_word_suffix"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merged = [self._ids[left + right] for left, right in pairs]
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(self._ids.values()) + 2)
        ]
        for rank, (left, right) in enumerate(pairs):
            self._ranks[self._ids[left]][self._ids[right]] = rank

        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._latin_pieces = _build_latin_pretokenizer(config, tokenizer)
        self._special = {
            token["content"]: token["id"]
            for token in config["added_tokens"]
            if special_tokens
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._recent_word = lru_cache(WORD_CACHE_SIZE)(self._encode_word)
        self._recent_piece = lru_cache(WORD_CACHE_SIZE)(self._encode_piece)

    def __call__(self, word: str) -> bytes:
        return (
            self._recent_word(word)
            if len(word) <= MAX_CACHED_WORD_LENGTH
            else self._encode_word(word)
        )

    def _encode_word(self, word: str) -> bytes:
        encode_piece = (
            self._recent_piece
            if len(word) <= MAX_CACHED_WORD_LENGTH
            else self._encode_piece
        )
        parts = self._around_special(word)
        if len(parts) == 1 and (pieces := self._latin_pieces(word)):
            return b"".join(map(encode_piece, pieces))
        encoded = []
        for part in parts:
            if part in self._special:
                encoded.append(array("i", [self._special[part]]).tobytes())
            else:
                encoded += [
                    encode_piece(piece) for piece, _ in self._cut(self._normalise(part))
                ]
        return b"".join(encoded)

    def _encode_piece(self, piece: str) -> bytes:
        symbols = [
            self._ids[char]
            for char in (*piece[:-1], piece[-1] + self._word_end)
            if char in self._ids
        ]
        return array("i", merge_symbols(symbols, self._ranks, self._merged)).tobytes()


class BpeCodec:
    """A BPE tokenizer that drops whitespace, uses an end-of-word suffix and has no decoder configured.

    If ``special_tokens`` is true, special tokens in the input map to their ids; otherwise they are ordinary text.
    No tokens are inserted, and there is no truncation or padding. The lookup tables are built lazily, so
    broadcasting the codec ships only the file's content.
    """

    def __init__(self, content: bytes, special_tokens: bool = True):
        self._content = content
        self._special_tokens = special_tokens
        config = json.loads(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        token_options = ("normalized", "single_word")
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("only BPE tokenizers that mark word ends are supported")
        if (
            config["decoder"]
            or any(map(model.get, options))
            or any(t[o] for t in added_tokens for o in token_options)
        ):
            raise ValueError(
                f"a decoder and the options {', '.join(options + token_options)} are not supported"
            )
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, special_tokens: bool = True
    ) -> "BpeCodec":
        """Load a tokenizer file from any file system that Spark can access."""
        folder, _, name = (path or default_tokenizer_path()).rpartition("/")
        return cls(HadoopFolder(spark, folder or ".").read(name), special_tokens)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_encoder", "_strings")
        }

    @cached_property
    def _encoder(self) -> WordEncoder:
        return WordEncoder(json.loads(self._content), self._special_tokens)

    @cached_property
    def _strings(self) -> pa.Array:
        vocab = json.loads(self._content)["model"]["vocab"] | self.special_ids
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. A null text gives an empty list."""
        words = TokenizedTexts(texts)
        encoded = list(
            map(self._encoder, words.vocabulary.to_numpy(zero_copy_only=False))
        )
        ids = np.frombuffer(b"".join(encoded), np.int32)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ids.itemsize
        starts = sizes_to_offsets(lengths)[words.codes]
        lengths = lengths[words.codes]
        offsets = pa.array(
            sizes_to_offsets(segment_sums(lengths, words.offsets)), pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, ids[concat_ranges(starts, lengths)])

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids into space-separated vocabulary strings, skipping null and unknown ids."""
        ids = token_ids.flatten().fill_null(GONE).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._strings))
        in_vocab[in_vocab] = self._strings.is_valid().to_numpy(zero_copy_only=False)[
            ids[in_vocab]
        ]
        lengths = segment_sums(
            in_vocab,
            sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
        )
        tokens = pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(lengths), pa.int32()),
            self._strings.take(ids[in_vocab]),
        )
        return pc.binary_join(tokens, " ")


def encode_text(spark: SparkSession, codec: BpeCodec, text: Column | str) -> Column:
    """Encode a text column as arrays of token ids. Null gives an empty array."""
    broadcast_codec = spark.sparkContext.broadcast(codec)
    return make_arrow_udf(
        spark, lambda texts: broadcast_codec.value.encode(texts), "array<int>"
    )(text)


def decoded(spark: SparkSession, codec: BpeCodec, token_ids: Column | str) -> Column:
    """Decode a column of token id arrays into text. Null gives an empty string."""
    broadcast_codec = spark.sparkContext.broadcast(codec)
    return make_arrow_udf(
        spark, lambda ids: broadcast_codec.value.decode(ids), "string"
    )(token_ids)


def with_tokens(
    docs: DataFrame, codec: BpeCodec, output_col: str = "tokens"
) -> DataFrame:
    """Add a struct column ``output_col`` with the token ``ids`` of ``text`` and their ``decoded`` text, in one pass.

    A null text has no ids and decodes to an empty string. All rows and columns are preserved, except that an existing
    ``output_col`` is replaced. Duplicate rows get the same ids, and empty input gives empty output. Each text is
    encoded in a single task, however long it is.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_codec.value.decode(ids)], ["ids", "decoded"]
        )

    tokenize = make_arrow_udf(
        docs.sparkSession, encode_and_decode, "ids array<int>, decoded string"
    )
    return docs.withColumn(output_col, tokenize("text"))
