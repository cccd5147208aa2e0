"""Deduplicate lines and runs of lines with a suffix array, keeping first occurrences. Uses only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.llm.expressions import (
    SPANS_TYPE,
    document_key,
    let,
    merge_spans,
    index_range,
    join_document_results,
)
from ledgerloom.llm.suffix_array import build_suffix_array


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _line_ranges(lines: Column, runs: Column) -> Column:
    """Convert runs indexed over non-blank lines to ranges indexed over all lines."""

    def reindex_runs(indices: Column) -> Column:
        return transform(
            runs, lambda run: struct(indices[run.start], indices[run.stop - 1] + 1)
        ).cast(SPANS_TYPE)

    return let(
        F.filter(index_range(size(lines)), lambda index: _is_non_blank(lines[index])),
        reindex_runs,
    )


def _drop_line_ranges(lines: Column, ranges: Column) -> Column:
    starts = concat(array(lit(0)), ranges.stop)
    stops = concat(ranges.start, array(size(lines)))
    retained_slices = zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return array_join(flatten(retained_slices), "\n")


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    doublings_per_sort: int = 4,
    name: str = "removed_lines",
) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_lines`` lines that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id``, then line number, and duplicates are detected on the original input. Lines
    are compared by a 64-bit hash of their exact content. Blank lines neither count towards a run nor break it, and
    are removed only inside one. The new column ``name`` lists the maximal removed ``(start, stop)`` ranges as 0-based
    line indices.

    All rows and columns are preserved, except that an existing ``name`` column is replaced. Null text stays null, and
    a text with all lines removed becomes empty. Rows with the same id and text are treated as one document and get
    the same result. Null ids sort first, and different texts with the same id are ordered by hash. Empty input
    produces empty output. Each text is processed whole and must fit in a single task.
    """
    lines = split("text", "\n")
    line_hashes = transform(F.filter(lines, _is_non_blank), lambda line: xxhash64(line))
    sequences = docs.select(
        document_key().alias("doc"), line_hashes.alias("symbols")
    ).distinct()
    duplicates = build_suffix_array(sequences, doublings_per_sort).later_copies(
        min_lines
    )

    annotated = join_document_results(docs, merge_spans(duplicates), name)
    runs = col(name).spans
    ranges = when(
        runs.isNotNull(), let(lines, lambda doc_lines: _line_ranges(doc_lines, runs))
    )
    annotated = annotated.withColumn(name, coalesce(ranges, array().cast(SPANS_TYPE)))
    deduplicated = when(
        size(name) > 0,
        let(lines, lambda doc_lines: _drop_line_ranges(doc_lines, col(name))),
    )
    return annotated.withColumn("text", coalesce(deduplicated, "text"))
