"""Score a random forest one tree at a time, using bitsets with one bit per row.

The trees share a small set of distinct splits. Each is evaluated once, so a node can route 64 rows per operation.
Votes are summed in tree order and normalised as in MLlib, so the probabilities are bit-for-bit identical.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerloom.operators.attribution import rebatch_feature_matrices

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_STEP = 30_000


class Forest(NamedTuple):
    """A forest encoded as distinct ``(feature, threshold)`` splits (``cuts``) and per-tree ``levels`` and ``votes``.

    Each level orders its nodes as all left children followed by all right children, and stores the positions and split
    ids of its internal nodes. ``votes`` is indexed by decision path, which has one bit per level, set for left branches.
    Votes are complex numbers so that one addition accumulates both label 0 (real) and label 1 (imaginary).
    """

    cuts: list[tuple[int, float]]
    levels: list[list[np.ndarray]]
    votes: list[np.ndarray]

    @classmethod
    def from_nodes(cls, trees: Sequence[Mapping[int, Mapping]]) -> "Forest":
        """Build a forest from each tree's nodes keyed by id (root 0). A leaf's ``value`` holds per-label weights."""
        splits, levels, votes = {}, [], []
        for nodes in trees:
            tree_levels, votes_by_path, level = [], {}, [(0, nodes[0])]
            while level:
                votes_by_path |= {
                    path: _normalise_vote(*node["value"])
                    for path, node in level
                    if node["left"] < 0
                }
                internal = [
                    (position, path, node)
                    for position, (path, node) in enumerate(level)
                    if node["left"] >= 0
                ]
                level = [
                    (path | 1 << len(tree_levels), nodes[node["left"]])
                    for _, path, node in internal
                ]
                level += [(path, nodes[node["right"]]) for _, path, node in internal]
                if internal:
                    split_ids = [
                        splits.setdefault(
                            (node["feature"], node["threshold"]), len(splits)
                        )
                        for *_, node in internal
                    ]
                    tree_levels.append(
                        np.array([[position for position, *_ in internal], split_ids])
                    )
            levels.append(tree_levels)
            votes.append(
                np.array(
                    [
                        votes_by_path.get(path, 0j)
                        for path in range(1 << len(tree_levels))
                    ]
                )
            )
        return cls(list(splits), levels, votes)

    def probabilities(self, columns: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each sample in an ``(n_features, n_rows)`` matrix."""
        n_rows = columns.shape[1]
        columns = np.ascontiguousarray(np.pad(columns, [(0, 0), (0, -n_rows % 64)]))
        split_masks = np.empty((len(self.cuts), columns.shape[1] // 64), np.uint64)
        for mask, (feature, threshold) in zip(split_masks, self.cuts):
            mask[:] = np.packbits(columns[feature] <= threshold).view(np.uint64)
        totals = np.zeros(n_rows, complex)
        for levels, votes in zip(self.levels, self.votes):
            totals += votes.take(_compute_decision_paths(levels, split_masks)[:n_rows])
        return totals.imag / (totals.real + totals.imag)


def _normalise_vote(negative: float, positive: float = 0.0) -> complex:
    total = negative + positive
    return complex(negative / total, positive / total) if total else 0j


def _compute_decision_paths(
    levels: Sequence[np.ndarray], split_masks: np.ndarray
) -> np.ndarray:
    """Return each row's decision path in one tree, given bitmasks of the rows at or below each split threshold."""
    paths = np.zeros(
        64 * split_masks.shape[1], np.min_scalar_type((1 << len(levels)) - 1)
    )
    node_masks = ~np.zeros((1, split_masks.shape[1]), np.uint64)
    for depth, (positions, split_ids) in enumerate(levels):
        parent_masks = node_masks.take(positions, axis=0)
        node_masks = np.empty((2 * len(positions), split_masks.shape[1]), np.uint64)
        left_masks = np.bitwise_and(
            parent_masks,
            split_masks.take(split_ids, axis=0),
            out=node_masks[: len(positions)],
        )
        np.bitwise_xor(parent_masks, left_masks, out=node_masks[len(positions) :])
        paths += np.unpackbits(
            np.bitwise_or.reduce(left_masks).view(np.uint8)
        ) * paths.dtype.type(1 << depth)
    return paths


def with_forest_probability(
    df: DataFrame, features_column: str, forest: Forest
) -> DataFrame:
    """Add the forest's ``probability`` of label 1, computed from the array column ``features_column``."""
    broadcast_forest = df.sparkSession.sparkContext.broadcast(tuple(forest))

    @arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in rebatch_feature_matrices(batches, ROWS_PER_STEP):
            yield pa.array(Forest._make(broadcast_forest.value).probabilities(columns))

    return df.withColumn("probability", predict_probability(features_column))
