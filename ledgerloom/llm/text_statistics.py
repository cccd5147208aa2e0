"""Text structure counts and the ratios derived from them for the quality models."""

from string import ascii_letters

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import greatest, lit

from ledgerloom.llm.tasks import make_arrow_udf
from ledgerloom.llm.words import (
    TokenizedTexts,
    byte_lookup_table,
    hash_integers,
    segment_sums,
    utf8_buffers,
)

REPEAT_WINDOW = 8
SYMBOLS = byte_lookup_table(b"#*$%&|<>")
LETTERS = byte_lookup_table(ascii_letters.encode() + bytes(range(128, 256)))
SENTENCE_ENDS = byte_lookup_table(b".!?")

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_echo_words",
    "n_upper_words",
    "n_letterless_words",
    "n_sentences",
)
# Ratio name -> (numerator, denominator).
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "sentences_per_word": ("n_sentences", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
}
MEASURES = ("n_words", *RATIOS)


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    keys = words.window_hashes(starts, REPEAT_WINDOW) ^ hash_integers(
        words.text_numbers[starts]
    )
    repeated_starts = starts[pd.Index(keys).duplicated(keep=False)]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered


def count_structure(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` for each text.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier line. ``n_repeat_words`` counts words
    covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text. ``n_echo_words`` counts
    words equal to the preceding word.
    """
    data, offsets = utf8_buffers(words.vocabulary)
    vocab_stats = {
        "word_chars": pc.utf8_length(words.vocabulary).to_numpy(),
        "n_symbols": segment_sums(SYMBOLS[data], offsets),
        "n_upper_words": pc.utf8_is_upper(words.vocabulary).to_numpy(
            zero_copy_only=False
        ),
        "n_letterless_words": segment_sums(LETTERS[data], offsets) == 0,
        "n_sentences": SENTENCE_ENDS[data[offsets[1:] - 1]],
    }
    text_word_keys = words.text_numbers << 32 | words.codes
    token_stats = {
        name: values[words.codes] for name, values in vocab_stats.items()
    } | {
        "n_repeat_words": _in_repeated_window(words),
        "n_distinct_words": np.diff(np.sort(text_word_keys), prepend=-1) != 0,
        "n_echo_words": np.diff(text_word_keys, prepend=-1) == 0,
    }
    line_counts = np.array(
        [
            _line_counts(text)
            for text in words.texts.cast(pa.large_binary()).to_pylist()
        ],
        np.int64,
    )
    counts = {
        name: segment_sums(values, words.offsets)
        for name, values in token_stats.items()
    }
    counts |= {"n_words": words.counts} | dict(
        zip(("n_lines", "n_dup_lines"), line_counts.reshape(-1, 2).T)
    )
    return {name: counts[name] for name in COUNTS}


def measure_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return a matrix with one row of ``MEASURES`` per text. Ratios with a zero denominator are 0."""
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in RATIOS.values()
    ]
    return np.column_stack((counts["n_words"], *ratios))


def structure_counts(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct column with the ``COUNTS`` of ``text``. All counts are 0 for null text."""

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.record_batch(count_structure(TokenizedTexts(texts))).to_struct_array()

    return make_arrow_udf(
        spark, count_batch, ", ".join(f"{name} long" for name in COUNTS)
    )(text)


def measure(counts: Column, name: str) -> Column:
    """Build the column expression for one of the ``MEASURES`` from a struct of counts."""
    if name not in RATIOS:
        return counts[name]
    numerator, denominator = RATIOS[name]
    return counts[numerator] / greatest(counts[denominator], lit(1))
