"""Decompose the output of an additive tree ensemble into staged margins and per-feature Shapley values.

A row reaches a leaf if each feature on the leaf's path falls within an interval. At a given leaf, a row is therefore
fully described by its *pattern*: a bitmask of the path conditions it satisfies. This allows exact interventional
Shapley values (Lundberg et al., 2020) to be computed in two passes, without comparing every row with every background
row. A Spark aggregation counts the background patterns, then a map weights each explained row's patterns by those
counts. The broadcast size depends only on the number and depth of the trees.

Adjacent leaves share most of their split thresholds, so they are grouped into *branches*. A branch's thresholds form a
small grid, and each row is assigned to one *box* of that grid. Patterns are computed once per box rather than per row.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from math import factorial, inf, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DEPTH = 8
BOXES_PER_BRANCH = 1024
ROWS_PER_STEP = 80_000


class Tree(NamedTuple):
    """A decision tree stored by leaf. ``paths[leaf]`` indexes the leaf's conditions ``low < row[feature] <= high``."""

    values: np.ndarray
    paths: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: Mapping[int, Mapping], scale: float) -> "Tree":
        """Build a tree from ``nodes`` keyed by ID, with the root at 0.

        Leaves have a ``value`` and a negative ``left``; splits have ``feature``, ``threshold``, ``left`` and ``right``.
        """
        leaves, stack = [], [(0, {})]
        while stack:
            node_id, bounds = stack.pop()
            node = nodes[node_id]
            if node["left"] < 0:
                leaves.append((node["value"] * scale, bounds))
                continue
            feature = node["feature"]
            threshold = node["threshold"]
            low, high = bounds.get(feature, (-inf, inf))
            stack.append(
                (node["left"], bounds | {feature: (low, min(high, threshold))})
            )
            stack.append(
                (node["right"], bounds | {feature: (max(low, threshold), high)})
            )

        depth = max(len(bounds) for _, bounds in leaves) or 1
        if depth > MAX_DEPTH:
            raise ValueError(
                f"a path tests {depth} features; at most {MAX_DEPTH} are supported"
            )
        # Pad shorter paths with condition 0, which is always true and so contributes nothing.
        conditions = {(0, -inf, inf): 0}
        paths = np.zeros((len(leaves), depth), dtype=np.intp)
        for path, (_, bounds) in zip(paths, leaves):
            for slot, (feature, interval) in enumerate(bounds.items()):
                path[slot] = conditions.setdefault(
                    (feature, *interval), len(conditions)
                )
        return cls(
            np.array([value for value, _ in leaves]),
            paths,
            *map(np.array, zip(*conditions)),
        )

    @property
    def depth(self) -> int:
        return self.paths.shape[1]

    def patterns(self, columns: np.ndarray) -> np.ndarray:
        """Return a (leaves, rows) array of bitmasks, with a bit set for each path condition the row satisfies."""
        feature_values = columns[self.feature]
        satisfied = (
            (feature_values > self.low[:, None])
            & (feature_values <= self.high[:, None])
        ).view(np.uint8)
        return sum(
            satisfied[self.paths[:, slot]] * np.uint8(1 << slot)
            for slot in range(self.depth)
        )

    def cells(self, patterns: np.ndarray) -> np.ndarray:
        """Convert ``patterns`` to indices into a flattened (leaves, patterns) table."""
        return patterns + (np.arange(len(self.values)) << self.depth)[:, None]

    def output(self, patterns: np.ndarray) -> np.ndarray:
        """Return the value of the leaf each row reaches, or 0 if it reaches no leaf in this branch."""
        return np.where(
            patterns.max(axis=0) == (1 << self.depth) - 1,
            self.values[patterns.argmax(axis=0)],
            0,
        )

    def add_contributions(
        self, totals: np.ndarray, patterns: np.ndarray, leaf_shap: np.ndarray
    ) -> None:
        """Add contributions to ``totals`` (features, rows) from ``leaf_shap`` (leaves, patterns, conditions)."""
        for path, leaf_patterns, table in zip(self.paths, patterns, leaf_shap):
            leaf_patterns = leaf_patterns.astype(np.intp)
            for condition, by_pattern in zip(path[path > 0], table.T):
                totals[self.feature[condition]] += by_pattern[leaf_patterns]


class Branch(NamedTuple):
    """A subset of a tree's leaves. ``tree`` indexes into ``features``, and ``cuts`` holds each feature's thresholds."""

    tree: Tree
    features: list[int]
    cuts: list[list[float]]

    @classmethod
    def of(
        cls, tree: Tree, leaves: slice, thresholds: Mapping[int, set[float]]
    ) -> "Branch":
        features = sorted(thresholds) or [0]
        used = np.union1d(tree.paths[leaves], 0)
        conditions = (
            np.searchsorted(features, tree.feature[used]),
            tree.low[used],
            tree.high[used],
        )
        subtree = Tree(
            tree.values[leaves], np.searchsorted(used, tree.paths[leaves]), *conditions
        )
        return cls(
            subtree,
            features,
            [sorted(thresholds.get(feature, ()), reverse=True) for feature in features],
        )

    @property
    def n_boxes(self) -> int:
        return prod(len(thresholds) + 1 for thresholds in self.cuts)

    def boxes(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's box index in the grid formed by the split thresholds."""
        box_ids = np.zeros(columns.shape[1], np.min_scalar_type(self.n_boxes))
        for feature, thresholds in zip(self.features, self.cuts):
            box_ids *= len(thresholds) + 1
            for threshold in thresholds:
                box_ids += (columns[feature] <= threshold).view(np.uint8)
        return box_ids.astype(np.intp)

    def patterns(self) -> np.ndarray:
        """Return the (leaves, boxes) patterns, evaluated at each box's upper corner and shared by all its rows."""
        coords = np.indices([len(cuts) + 1 for cuts in self.cuts]).reshape(
            len(self.cuts), -1
        )
        return self.tree.patterns(
            np.array(
                [np.array([inf, *cuts])[idx] for cuts, idx in zip(self.cuts, coords)]
            )
        )

    def pattern_counts(self, box_counts: np.ndarray) -> np.ndarray:
        """Aggregate per-box row counts into a flattened (leaves, patterns) table."""
        n_leaves = len(self.tree.values)
        cells = self.tree.cells(self.patterns())
        return np.bincount(
            cells.ravel(), np.tile(box_counts, n_leaves), n_leaves << self.tree.depth
        )


def split_into_branches(tree: Tree) -> Iterator[Branch]:
    """Group consecutive leaves into branches, extending each while its grid stays within ``BOXES_PER_BRANCH``."""
    conditions = list(zip(tree.feature.tolist(), tree.low.tolist(), tree.high.tolist()))
    start, cuts = 0, {}
    for leaf, path in enumerate(tree.paths.tolist()):
        leaf_cuts = {
            feature: set(bounds) - {-inf, inf}
            for feature, *bounds in (conditions[i] for i in path if i)
        }
        merged_cuts = cuts | {
            feature: bounds | cuts.get(feature, set())
            for feature, bounds in leaf_cuts.items()
        }
        if (
            leaf > start
            and prod(len(bounds) + 1 for bounds in merged_cuts.values())
            > BOXES_PER_BRANCH
        ):
            yield Branch.of(tree, slice(start, leaf), cuts)
            start, merged_cuts = leaf, leaf_cuts
        cuts = merged_cuts
    yield Branch.of(tree, slice(start, None), cuts)


def _shapley_weights(depth: int) -> np.ndarray:
    """Return the Shapley weights of a leaf's value, indexed by background pattern, row pattern and condition.

    A coalition reaches the leaf if it includes every feature whose condition only the row satisfies, and none whose
    condition only the background satisfies. A feature's weight is the probability that it is pivotal in a random
    permutation, negated if including it makes the leaf unreachable.
    """
    n_patterns = 1 << depth
    weights = np.zeros((n_patterns, n_patterns, depth))
    bits = 1 << np.arange(depth)
    for background, row in np.ndindex(n_patterns, n_patterns):
        if background | row == n_patterns - 1:
            row_only = (row & ~background & bits) > 0
            background_only = (background & ~row & bits) > 0
            a, b = row_only.sum(), background_only.sum()
            probability = factorial(a) * factorial(b) / factorial(a + b)
            weights[background, row] = probability * (
                row_only / max(a, 1) - background_only / max(b, 1)
            )
    return weights


def _broadcast_trees(rows: DataFrame, trees: Sequence[Tree]) -> Broadcast:
    """Broadcast the trees as plain tuples, so they can be unpickled without this module."""
    return rows.sparkSession.sparkContext.broadcast([tuple(tree) for tree in trees])


def _broadcast_branches(rows: DataFrame, branches: Iterable[Branch]) -> Broadcast:
    return rows.sparkSession.sparkContext.broadcast(
        [(tuple(tree), *grid) for tree, *grid in branches]
    )


def _get_broadcast_branches(branches_bc: Broadcast) -> list[Branch]:
    return [Branch(Tree._make(tree), *grid) for tree, *grid in branches_bc.value]


def _columns(features: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow batch of feature arrays to a (features, rows) matrix."""
    return np.ascontiguousarray(
        features.flatten().to_numpy().reshape(len(features), -1).T
    )


def rebatch_feature_matrices(
    batches: Iterable[pa.Array], n_rows: int
) -> Iterator[np.ndarray]:
    """Combine batches into (features, rows) matrices of about ``n_rows`` rows to amortize per-tree overhead."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(_columns(batch))
        if sum(columns.shape[1] for columns in buffer) >= n_rows:
            matrix, buffer = np.hstack(buffer), []
            yield matrix
    if buffer:
        yield np.hstack(buffer)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def with_staged_margins(
    rows: DataFrame, features_col: str, trees: Sequence[Tree], stages: Sequence[int]
) -> DataFrame:
    """Add a ``margins`` column with the summed output of the first ``n`` trees for each ``n`` in ``stages``."""
    branches_by_tree = [list(split_into_branches(tree)) for tree in trees]
    stage_ends = np.cumsum([len(branches) for branches in branches_by_tree])[
        np.array(stages) - 1
    ]
    branches_bc = _broadcast_branches(rows, chain.from_iterable(branches_by_tree))

    @arrow_udf("array<double>")
    def compute_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in rebatch_feature_matrices(batches, ROWS_PER_STEP):
            running_margins = np.zeros(columns.shape[1])
            staged_margins = np.empty((len(stage_ends), columns.shape[1]))
            for n_branches, branch in enumerate(
                _get_broadcast_branches(branches_bc), 1
            ):
                running_margins += branch.tree.output(branch.patterns())[
                    branch.boxes(columns)
                ]
                staged_margins[stage_ends == n_branches] = running_margins
            yield _to_list_array(staged_margins.T)

    return rows.withColumn("margins", compute_margins(features_col))


def with_margin_deltas(
    rows: DataFrame,
    features_col: str,
    trees: Sequence[Tree],
    grid: Sequence[Sequence[float]],
) -> DataFrame:
    """Add a ``changes`` column with the margin delta from setting each feature to each of its ``grid`` values.

    Changing one feature can only move a row to a leaf whose other conditions it already satisfies, so a single
    evaluation of each tree covers all grid values.
    """
    trees_bc, grid = _broadcast_trees(rows, trees), [
        np.array(values, float)[:, None] for values in grid
    ]

    @arrow_udf("array<double>")
    def compute_deltas(batch: pa.Array) -> pa.Array:
        columns = _columns(batch)
        totals = [np.zeros((len(values), len(batch))) for values in grid]
        for tree in map(Tree._make, trees_bc.value):
            patterns = tree.patterns(columns)
            full_mask = np.uint8((1 << tree.depth) - 1)
            current_leaves = patterns.argmax(axis=0)
            for feature in set(tree.feature[1:]):
                uses_feature = (tree.feature[tree.paths] == feature) & (tree.paths > 0)
                (leaves, slots), conditions = (
                    uses_feature.nonzero(),
                    tree.paths[uses_feature],
                )
                is_reachable = (
                    patterns[leaves] | (1 << slots).astype(np.uint8)[:, None]
                ) == full_mask
                in_interval = (grid[feature] > tree.low[conditions]) & (
                    grid[feature] <= tree.high[conditions]
                )
                deltas = (in_interval * tree.values[leaves]) @ is_reachable.astype(
                    float
                )
                deltas -= (tree.values * uses_feature.any(axis=1))[current_leaves]
                totals[feature] += deltas
        return _to_list_array(np.vstack(totals).T)

    return rows.withColumn("changes", compute_deltas(features_col))


def _compute_pattern_frequencies(
    background: DataFrame, features_col: str, branches: Sequence[Branch]
) -> Iterator[np.ndarray]:
    """Yield a (leaves, patterns) table per branch with the fraction of background rows matching each pattern."""
    branches_bc = _broadcast_branches(background, branches)

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_branches = _get_broadcast_branches(branches_bc)
        box_counts = [np.zeros(branch.n_boxes, np.intp) for branch in local_branches]
        for columns in rebatch_feature_matrices(
            (batch.column(0) for batch in batches), ROWS_PER_STEP
        ):
            for branch, total in zip(local_branches, box_counts):
                total += np.bincount(branch.boxes(columns), minlength=len(total))
        totals = [
            branch.pattern_counts(total)
            for branch, total in zip(local_branches, box_counts)
        ]
        yield pa.record_batch({"branch": np.arange(len(totals)), "counts": totals})

    partial_counts = background.select(features_col).mapInArrow(
        count_patterns, "branch bigint, counts array<double>"
    )
    sum_expr = vector_to_array(Summarizer.sum(array_to_vector("counts"))).alias(
        "counts"
    )
    branch_counts = (
        partial_counts.groupBy("branch")
        .agg(sum_expr)
        .toArrow()
        .sort_by("branch")["counts"]
    )
    for branch, counts in zip(branches, branch_counts):
        table = counts.values.to_numpy().reshape(len(branch.tree.values), -1)
        yield table / table[0].sum()


def with_contributions(
    rows: DataFrame, background: DataFrame, features_col: str, trees: Sequence[Tree]
) -> DataFrame:
    """Add ``margin`` (the summed tree output), ``base_value`` (its mean over ``background``) and ``contributions``.

    ``contributions`` holds one exact Shapley value per element of the ``features_col`` array, computed against all
    background rows. The values sum to ``margin - base_value``.
    """
    branches = [branch for tree in trees for branch in split_into_branches(tree)]
    frequencies = list(_compute_pattern_frequencies(background, features_col, branches))
    base_value = float(
        sum(
            branch.tree.values @ freq[:, -1]
            for branch, freq in zip(branches, frequencies)
        )
    )
    weights = {
        depth: _shapley_weights(depth).reshape(1 << depth, -1)
        for depth in {tree.depth for tree in trees}
    }
    branches_bc = _broadcast_branches(rows, branches)
    frequencies_bc = rows.sparkSession.sparkContext.broadcast(frequencies)

    @arrow_udf("margin double, contributions array<double>")
    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in rebatch_feature_matrices(batches, ROWS_PER_STEP):
            margins = np.zeros(columns.shape[1])
            contributions = np.zeros(columns.shape)
            for branch, freq in zip(
                _get_broadcast_branches(branches_bc), frequencies_bc.value
            ):
                tree = branch.tree
                patterns = branch.patterns()
                box_ids = branch.boxes(columns)
                leaf_shap = (
                    (freq * tree.values[:, None]) @ weights[tree.depth]
                ).reshape(*freq.shape, tree.depth)
                box_shap = np.zeros((len(branch.features), branch.n_boxes))
                tree.add_contributions(box_shap, patterns, leaf_shap)
                for feature, feature_shap in zip(branch.features, box_shap):
                    contributions[feature] += feature_shap[box_ids]
                margins += tree.output(patterns)[box_ids]
            yield pa.StructArray.from_arrays(
                [pa.array(margins), _to_list_array(contributions.T)],
                ["margin", "contributions"],
            )

    explained = rows.withColumn("_explained", explain(features_col))
    return explained.select(
        *rows.columns, "_explained.*", lit(base_value).alias("base_value")
    )
