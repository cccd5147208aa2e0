"""Deterministic train/test splits and class weights for imbalanced data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from ledgerloom.operators.ordered import with_row_number

RADIX_BITS = 10


@dataclass(frozen=True)
class Split:
    """A DataFrame with a ``split`` column of ``'train'`` or ``'test'``, and each split's row counts per label."""

    rows: DataFrame
    train_counts: dict[int, int]
    test_counts: dict[int, int]


def stratified_split(
    df: DataFrame,
    label: str,
    id_column: str,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> Split:
    """Hold out exactly ``test_fraction`` of each class, rounded to the nearest row.

    Within each class, the rows with the lowest hashes of their unique id are held out, so the split is independent
    of row order and partitioning. ``df`` is never sorted, but it is scanned several times.
    """
    id_hash = xxhash64(lit(seed), id_column)
    hashed_df = df.select(label, id_hash.alias("draw"))
    shift = 64 - RADIX_BITS
    buckets = _collect_hash_buckets(hashed_df, label, shift)
    class_sizes = {
        value: sum(n for n, *_ in class_buckets)
        for value, class_buckets in buckets.items()
    }
    n_test = {value: int(n * test_fraction + 0.5) for value, n in class_sizes.items()}

    # Radix selection: each pass refines only the bucket that contains a class's first training row.
    thresholds = {}
    ranks = {value: rank for value, rank in n_test.items() if rank < class_sizes[value]}
    while ranks:
        is_candidate = lit(False)
        for value in list(ranks):
            for n, min_hash, max_hash in buckets[value]:
                if ranks[value] < n:
                    break
                ranks[value] -= n
            if ranks[value] == 0 or min_hash == max_hash:
                thresholds[value] = min_hash
                del ranks[value]
            else:
                is_candidate |= (col(label) == value) & col("draw").between(
                    min_hash, max_hash
                )
        shift = max(shift - RADIX_BITS, 0)
        buckets = (
            _collect_hash_buckets(hashed_df.filter(is_candidate), label, shift)
            if ranks
            else {}
        )

    split_name = when(
        id_hash >= _lookup_by_label(label, thresholds, "bigint"), "train"
    ).otherwise("test")
    return Split(
        df.withColumn("split", split_name),
        {value: n - n_test[value] for value, n in class_sizes.items()},
        n_test,
    )


def with_validation(
    split: Split, label: str, id_column: str, fraction: float = 0.2, seed: int = 42
) -> Split:
    """Reassign exactly ``fraction`` of each class's training rows to ``'validation'``, leaving test rows unchanged.

    The hash differs from that of a split with the same ``seed``. ``train_counts`` covers the remaining training rows.
    """
    inner_split = stratified_split(
        split.rows.filter("split = 'train'"), label, id_column, fraction, ~seed
    )
    df = inner_split.rows.replace("test", "validation", "split").unionByName(
        split.rows.filter("split != 'train'")
    )
    return Split(df, inner_split.train_counts, split.test_counts)


def with_folds(
    df: DataFrame, label: str, id_column: str, n_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Add a zero-based stratified ``fold``; within each class, fold sizes differ by at most one row.

    Rows are assigned round-robin by unique id hash. The sort is range-partitioned, so a class need not fit in one task.
    """
    if n_folds < 2:
        raise ValueError("there must be at least two folds")
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed), id_column))
    numbered_df = with_row_number(hashed_df, [label], ["_draw", id_column], "_turn")
    return numbered_df.withColumn("fold", expr(f"int((_turn - 1) % {n_folds})")).drop(
        "_draw", "_turn"
    )


def _collect_hash_buckets(
    hashed_df: DataFrame, label: str, shift: int
) -> dict[int, list[tuple[int, int, int]]]:
    """Collect each class's ``(count, min_hash, max_hash)`` buckets, grouped and ordered by ``hash >> shift``."""
    bucket_stats = (
        hashed_df.dropna()
        .groupBy(label, shiftright("draw", shift))
        .agg(count("*"), F.min("draw"), F.max("draw"))
    )
    buckets: dict[int, list] = {}
    for value, _, *bucket in sorted(bucket_stats.collect()):
        buckets.setdefault(value, []).append(tuple(bucket))
    return buckets


def split_by_hash(column: str, test_fraction: float = 0.2, seed: int = 42) -> Column:
    """Assign about ``test_fraction`` of values to ``'test'`` and the rest to ``'train'``. Equal values share a split."""
    bucket = pmod(xxhash64(lit(seed), column), lit(10_000))
    return when(bucket < test_fraction * 10_000, "test").otherwise("train")


def balanced_weight(label: str, counts: Mapping[int, int]) -> Column:
    """Return a weight column that gives each of two classes half of the total weight."""
    return _lookup_by_label(label, balanced_weights(counts), "double")


def balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return the ``balanced_weight`` of each non-empty class."""
    total = sum(counts.values())
    return {value: total / (2 * n) for value, n in counts.items() if n}


def positive_weight(label: str, counts: Mapping[int, int]) -> Column:
    """Return a weight column: 1 for class 0, and the ratio of negatives to positives for class 1."""
    return _lookup_by_label(label, positive_weights(counts), "double")


def positive_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Return the ``positive_weight`` of each class."""
    return {0: 1.0, 1: counts.get(0, 0) / max(counts.get(1, 0), 1)}


def _lookup_by_label(
    label: str, values: Mapping[int, float | None], data_type: str
) -> Column:
    case_expr = lit(None).cast(data_type)
    for key, value in values.items():
        case_expr = when(col(label) == key, value).otherwise(case_expr)
    return case_expr
