"""Cleaning, counting and cutting text, all inside the JVM."""

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    contains,
    expr,
    format_string,
    from_json,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

# For use inside a character class: Unicode's white space other than the plain space, and the four
# information separators.
SPECIAL_WHITESPACE = r"\t-\r\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def strip_patterns(text: Column, patterns: Sequence[str]) -> Column:
    """Replace each pattern's matches by a space, one pattern after the other, ignoring case and spanning lines."""
    for pattern in patterns:
        flags = "(?is)" if pattern.isascii() else "(?ius)"
        text = regexp_replace(text, flags + pattern, " ")
    return text


def normalize_whitespace(text: Column) -> Column:
    """Turn each run of white space into one space, and trim.

    Printable ASCII and lone spaces are passed over without a look at the long character class, which is several
    times faster than one pattern for all runs.
    """
    plain = regexp_replace(text, f"[^ -~](?<=[{SPECIAL_WHITESPACE}])", " ")
    return trim(regexp_replace(plain, "  +", " "))


def word_count(squeezed: str) -> Column:
    """The number of words in a column of squeezed text."""
    spaces = f"octet_length(`{squeezed}`) - octet_length(replace(`{squeezed}`, ' '))"
    return expr(f"if(`{squeezed}` = '', 0L, {spaces} + 1L)")


def count_terms(
    text: Column | str, terms: Sequence[str], whole_words: bool = False
) -> Column:
    """Sum each non-empty term's non-overlapping occurrences in a column; case matters.

    Terms are literal text and are counted one by one, so a passage can count for several. Unless
    ``whole_words`` is set, they are also found inside other words.
    """

    def occurrences(term: Column) -> Column:
        if whole_words:
            quoted = regexp_replace(term, r"\p{Punct}", r"\\$0")
            return regexp_count(
                text, format_string(r"(?<![\p{L}\p{N}])%s(?![\p{L}\p{N}])", quoted)
            )
        removed = octet_length(text) - octet_length(replace(text, term))
        return (removed / octet_length(term)).cast("int")

    return aggregate(
        string_array(terms),
        expr("0L"),
        lambda total, term: when(
            contains(text, term), total + occurrences(term)
        ).otherwise(total),
    )


def string_array(values: Sequence[str]) -> Column:
    """A constant array, passed to the JVM in one piece instead of one call per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def mentions(text: str, patterns: Sequence[str]) -> Column:
    """1 if any of the patterns occurs in a column, else 0; case matters.

    Patterns are searched one by one. One that starts with a plain word lets the search skip through the text,
    which an alternation would not.
    """
    return reduce(or_, map(col(text).rlike, patterns), lit(False)).cast("int")


def split_sentences(squeezed: str, min_length: int = 21) -> Column:
    """A column's sentences of at least ``min_length`` code points. A sentence ends at ``.``, ``!`` or ``?``."""
    return expr(
        f"filter(split(`{squeezed}`, '(?<=[.!?]) '), piece -> length(piece) >= {min_length})"
    )


def letter_tokens(text: Column | str) -> Column:
    """The runs of letters in the lower-cased text."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
