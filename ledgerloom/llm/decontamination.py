"""Detect benchmark passages in training documents by winnowing, using only DataFrame functions.

Winnowing selects the smallest hash from every ``w`` consecutive word ``k``-grams. Two texts that share a passage of
``k + w - 1`` words select the same n-gram within it, so a join on the selected fingerprints finds every passage of
that length (Schleimer, Wilkerson and Aiken, 2003). Each hit is then expanded to the few windows that contain it, and
those are matched on their text. Hits are never joined directly to items, however many items share the n-gram.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ledgerloom.llm.expressions import (
    document_key,
    let,
    merge_spans,
    index_range,
    sliding_reduce,
    total_span_length,
    join_document_results,
)
from ledgerloom.operators.joins import fan_out, join_lookup
from ledgerloom.sources.workspace import checkpoint

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
POSITION_MASK = 2**31 - 1


def _words(text: Column) -> Column:
    lowercased = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text`` (0 for null). This is the denominator of the contamination ratio."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def winnow(word_hashes: Column, guarantee: int) -> Column:
    """Select fingerprints ``(at, width, fingerprint)``, at least one in every ``guarantee`` consecutive words."""
    width = guarantee * 3 // 5 + 1

    def select_fingerprints(ngrams: Column) -> Column:
        def to_fingerprint(key: Column) -> Column:
            pos = key.bitwiseAND(POSITION_MASK).cast("int")
            return struct(
                pos.alias("at"),
                lit(width).alias("width"),
                ngrams[pos].alias("fingerprint"),
            )

        # Pack the position into the low bits so that one minimum gives the smallest hash and its leftmost position.
        keys = transform(
            ngrams, lambda ngram, pos: ngram.bitwiseAND(~POSITION_MASK).bitwiseOR(pos)
        )
        n_windows = greatest(size(ngrams) - guarantee + 1, lit(0))
        minima = F.slice(
            sliding_reduce(keys, guarantee - width + 1, least), 1, n_windows
        )
        return transform(array_distinct(minima), to_fingerprint)

    return let(sliding_reduce(word_hashes, width, xxhash64), select_fingerprints)


def _window_ranges(first: Column, count: Column, length: Column) -> Column:
    """Build ``count`` sliding windows ``(start, stop)`` of ``length`` words, starting at ``first`` with stride 1."""
    return transform(
        index_range(count),
        lambda step: struct(
            (first + step).alias("start"), (first + step + length).alias("stop")
        ),
    )


def _extract_passages(words: Column, windows: Column) -> Column:
    """Return the in-bounds windows, each with its ``passage`` text and ``n_words``, the total size of ``words``."""

    def add_passage(window: Column) -> Column:
        passage = array_join(
            F.slice(words, window.start + 1, window.stop - window.start), " "
        )
        return window.withField("passage", passage).withField("n_words", size(words))

    return transform(
        F.filter(
            windows, lambda window: (window.start >= 0) & (window.stop <= size(words))
        ),
        add_passage,
    )


def _guarantee_threshold(n_words: Column, window: int) -> Column:
    """Return an item's winnowing guarantee threshold.

    Items shorter than ``window`` round their length down to a power of two, to limit the number of distinct thresholds.
    """
    powers = [2**exponent for exponent in reversed(range((window - 1).bit_length()))]
    return coalesce(*(when(n_words >= length, length) for length in (window, *powers)))


def _item_fingerprints(items: DataFrame, guarantees: Sequence[int]) -> DataFrame:
    """Return the distinct item fingerprints, each with the ``lengths`` of the windows it can represent."""
    hashes = _hash_words(col("words"))
    ngrams = coalesce(
        *(
            when(col("guarantee") == length, winnow(hashes, length))
            for length in guarantees
        )
    )
    return (
        items.select("length", inline(ngrams))
        .groupBy("fingerprint")
        .agg(collect_set("length").alias("lengths"))
    )


def _item_passages(items: DataFrame) -> DataFrame:
    """Return the distinct passages and the ``item_ids`` that contain each. Items from one template share a row."""
    words, length = col("words"), col("length")
    passages = _extract_passages(
        words, _window_ranges(lit(0), size(words) - length + 1, length)
    )
    by_passage = items.select("item_id", inline(passages)).groupBy("passage")
    return checkpoint(
        by_passage.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _candidate_passages(
    texts: DataFrame, fingerprints: DataFrame, guarantees: Sequence[int]
) -> DataFrame:
    """Return the distinct passages per ``doc`` that contain one of ``fingerprints`` and match one of its lengths."""
    words = _words(col("text"))
    length = col("length")
    ngrams = let(
        _hash_words(words),
        lambda hashes: concat(*(winnow(hashes, guarantee) for guarantee in guarantees)),
    )
    hits = join_lookup(
        texts.select("doc", inline(ngrams)), fingerprints, ["fingerprint"]
    )
    hit_ranges = _window_ranges(
        col("at") + col("width") - length, length - col("width") + 1, length
    )
    windows = hits.withColumn("length", explode("lengths")).select(
        "doc", explode(hit_ranges).alias("window")
    )
    by_doc = texts.join(
        windows.groupBy("doc").agg(collect_set("window").alias("windows")), "doc"
    )
    return checkpoint(
        by_doc.select(
            "doc",
            inline(
                let(
                    words,
                    lambda doc_words: _extract_passages(doc_words, col("windows")),
                )
            ),
        )
    )


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, min_percent: int
) -> DataFrame:
    """Return the merged word ``spans``, sorted ``item_ids``, ``n_hit`` and ``contaminated`` per matching ``doc``."""
    n_words = size("words")
    items = benchmark.select("item_id", _words(col("text")).alias("words")).filter(
        n_words > 0
    )
    items = items.withColumns(
        {
            "length": least(n_words, lit(window)),
            "guarantee": _guarantee_threshold(n_words, window),
        }
    )
    guarantees = sorted(
        {window} | {row[0] for row in items.select("guarantee").distinct().collect()}
    )

    texts = docs.select(document_key().alias("doc"), "text")
    candidates = _candidate_passages(
        texts, _item_fingerprints(items, guarantees), guarantees
    )
    overlaps = merge_spans(
        fan_out(candidates, _item_passages(items), ["passage"], spread_by="doc"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        F.max("n_words").cast("long").alias("n_words"),
    ).withColumn("n_hit", total_span_length(col("spans")))
    return overlaps.withColumn(
        "contaminated", 100 * col("n_hit") >= min_percent * col("n_words")
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    name: str = "contamination",
) -> DataFrame:
    """Add a struct column ``name`` with ``n_hit``, the matched word ``spans``, ``item_ids`` and ``contaminated``.

    A word matches if it is part of a passage equal to ``window`` consecutive words of a benchmark item, or to the
    whole of a shorter item. ASCII case and punctuation are ignored. A document is contaminated if at least one word,
    and at least ``min_percent`` percent of its words, match.

    All rows are preserved, including duplicates and null ids, as are all columns except an existing ``name``. A null
    text has no words. An item with no words matches nothing; one with a null id matches but is not listed. Empty
    input gives empty output, and an empty benchmark matches nothing. Texts are not split, so each must fit in a task.
    """
    defaults = {
        "n_hit": lit(0),
        "spans": array(),
        "item_ids": array(),
        "contaminated": lit(False),
    }
    joined = join_document_results(
        docs, find_benchmark_overlap(docs, benchmark, window, min_percent), name
    )
    return joined.withColumn(
        name,
        struct(
            *(coalesce(col(name)[key], defaults[key]).alias(key) for key in defaults)
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag as contaminated, preserving all columns."""
    contaminated = (
        find_benchmark_overlap(docs, benchmark, window, min_percent)
        .filter("contaminated")
        .select("doc")
    )
    keyed = docs.select(struct("*").alias("row"), document_key().alias("doc"))
    return keyed.join(contaminated, "doc", "left_anti").select("row.*")
