"""Train decision trees for a binary label on datasets too large for MLlib's trainers to handle well.

MLlib stores a sample count and a node id per row and tree, which costs kilobytes per row for a forest. Here a row
takes one byte per feature, and samples are regenerated from their seed. Each tree level is one Spark aggregation:
tasks build histograms by node, feature, bin and label, and the best splits are chosen from the merged histograms.

A block is one input partition. Sampling is seeded per block, so the trees do not depend on the cluster size.
"""

import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from math import ceil, e, factorial, sqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32
# A cell encodes a value's bin and its row's label as 2 * bin + label.
N_CELLS = 2 * N_BINS
SUMMARY_POINTS = 512
BLOCKS_PER_TASK = 32
TREES_PER_PASS = 30
# Node ids up to this depth fit in one byte.
COMPARED_LEVELS = 7
# Above this many tasks, histograms are merged with treeReduce before they reach the driver.
DIRECT_TASKS = 24
# Smaller gains are floating-point noise between equal means.
MIN_SPLIT_GAIN = 1e-24
# Blocks are already byte arrays. A serialised storage level would decompress them on every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


def _to_feature_blocks(rows: DataFrame) -> RDD:
    """Convert each non-empty partition to its id, its labels and an ``(n_features, n_rows)`` matrix."""

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids, labels, features = batch.columns
            record = (
                partition_ids[0].as_py(),
                labels.to_numpy().tobytes(),
                features.flatten().to_numpy().tobytes(),
            )
            yield pa.record_batch(
                [[field] for field in record], ["number", "labels", "values"]
            )

    def assemble_block(serialised: Iterator[tuple]) -> Iterator[tuple]:
        if records := list(serialised):
            partition_ids, labels, values = zip(*records)
            labels = np.frombuffer(b"".join(labels), np.uint8)
            yield partition_ids[0], labels, np.frombuffer(b"".join(values)).reshape(
                len(labels), -1
            ).T.copy()

    typed_df = rows.select(
        spark_partition_id(), col("label").cast("tinyint"), vector_to_array("features")
    )
    return typed_df.mapInArrow(
        serialise_batches, "number bigint, labels binary, values binary"
    ).rdd.mapPartitions(assemble_block)


def _find_weighted_quantile_cuts(
    values: np.ndarray, weights: np.ndarray, n_bins: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values, their cumulative weights, and indices to cut after for near-equal-weight bins."""
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    cum_weights = np.bincount(inverse_indices, weights).cumsum()
    if len(distinct) <= n_bins:
        return distinct, cum_weights, np.arange(len(distinct) - 1)
    targets = cum_weights[-1] * np.arange(1, n_bins) / n_bins
    return (
        distinct,
        cum_weights,
        np.unique(np.searchsorted((cum_weights[:-2] + cum_weights[1:-1]) / 2, targets)),
    )


def compute_bin_thresholds(
    rows: DataFrame, class_weights: np.ndarray
) -> list[np.ndarray]:
    """Return thresholds that divide each element of ``features`` into up to ``N_BINS`` bins of roughly equal weight."""

    def summarise_block(block: tuple) -> Iterator[tuple]:
        block_id, labels, columns = block
        for feature, values in enumerate(columns):
            distinct, cum_weights, bin_ends = _find_weighted_quantile_cuts(
                values, class_weights[labels], SUMMARY_POINTS
            )
            bin_ends = np.append(bin_ends, len(distinct) - 1)
            yield feature, (
                block_id,
                distinct[bin_ends],
                np.diff(cum_weights[bin_ends], prepend=0),
            )

    def merge_summaries(summaries: Iterable[tuple]) -> np.ndarray:
        _, values, weights = zip(*sorted(summaries))
        distinct, _, bin_ends = _find_weighted_quantile_cuts(
            np.concatenate(values), np.concatenate(weights), N_BINS
        )
        return (distinct[bin_ends] + distinct[bin_ends + 1]) / 2

    by_feature = (
        _to_feature_blocks(rows)
        .flatMap(summarise_block)
        .groupByKey(rows.sparkSession.sparkContext.defaultParallelism)
    )
    return [
        thresholds
        for _, thresholds in sorted(by_feature.mapValues(merge_summaries).collect())
    ]


def build_binned_blocks(rows: DataFrame, thresholds: Sequence[np.ndarray]) -> RDD:
    """Encode each partition of ``label`` and ``features`` as ``(block_id, cells)``, distributed evenly across cores."""

    def encode_block(block: tuple) -> tuple:
        block_id, labels, columns = block
        bins = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(thresholds, columns)
            ],
            np.uint8,
        )
        return block_id, 2 * bins + labels

    blocks = _to_feature_blocks(rows)
    n_blocks = blocks.getNumPartitions()
    n_tasks = max(
        min(n_blocks, blocks.context.defaultParallelism),
        ceil(n_blocks / BLOCKS_PER_TASK),
    )
    return blocks.map(encode_block).partitionBy(n_tasks, int)


def predict_leaf_nodes(
    routes: tuple, cells: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the leaf id for each of a block's ``rows``, using the ``routes`` of a ``GrownTree``.

    In the top levels, comparing a whole column per node is faster than looking up each row's split feature.
    """
    feature, last_left_cell, left, depth = routes
    nodes = np.zeros(cells.shape[1], np.uint8)
    for node, child in enumerate(left[: 2**COMPARED_LEVELS - 1].tolist()):
        if child != node:
            goes_right = cells[feature[node]] > last_left_cell[node]
            nodes += (nodes == node).view(np.uint8) * (
                goes_right.view(np.uint8) + np.uint8(child - node)
            )
    offsets = feature * cells.shape[1]
    nodes = nodes.take(rows).astype(np.intp)
    for _ in range(COMPARED_LEVELS, depth):
        nodes = left[nodes] + (
            cells.take(offsets[nodes] + rows) > last_left_cell.take(nodes)
        )
    return nodes


class GrownTree:
    """A tree stored as arrays indexed by node id. Children are ``left`` and ``left + 1``; a leaf points to itself.

    Splits maximise the reduction in weighted target variance, which matches the Gini criterion for a binary target.
    ``sums`` holds each node's row count, total weight and weighted target sum.
    """

    def __init__(
        self,
        seed: Sequence[int],
        class_weights: np.ndarray,
        n_features: int,
        max_features: int,
        min_leaf_rows: int,
    ):
        self.seed = [part % 2**64 for part in seed]
        self.depth = 0
        self.feature, self.bin, self.left, self.open = np.zeros((4, 1), np.intp)
        self.gain = np.zeros(1)
        self.sums = np.zeros((1, 3))
        self._class_weights = class_weights
        self._leaf_rows = min_leaf_rows
        self._n_features = n_features
        self._n_tried = max_features
        self._random = np.random.default_rng(self.seed)
        self._tried, self._counted, self._parents = (
            self._draw_features(),
            self.open,
            None,
        )
        # Counting all features enables histogram subtraction: larger child = parent - smaller child.
        self._counts_all = 2 * max_features > n_features

    @property
    def means(self) -> np.ndarray:
        """Each node's weighted mean target."""
        return self.sums[:, 2] / np.where(self.sums[:, 1] > 0, self.sums[:, 1], 1)

    def routes(self) -> tuple:
        is_leaf = self.left == np.arange(len(self.left))
        return (
            self.feature,
            np.where(is_leaf, N_CELLS, 2 * self.bin + 1).astype(np.uint8),
            self.left,
            self.depth,
        )

    def request(self) -> tuple:
        """Return the next level's histogram request: the seed, the routes, and the nodes and features to count."""
        return (
            self.seed,
            self.routes(),
            self._counted,
            None if self._counts_all else self._tried,
        )

    def _draw_features(self) -> np.ndarray:
        return np.sort(
            self._random.random((len(self.open), self._n_features)).argsort()[
                :, : self._n_tried
            ]
        )

    def split(self, histograms: np.ndarray, max_depth: int) -> None:
        """Split the open nodes, given the requested counts and target sums by node, feature, bin and label."""
        if self._parents is not None:
            counted = histograms.repeat(2, axis=1)
            siblings = (self._parents - histograms).repeat(2, axis=1)
            histograms = np.where(
                np.isin(self.open, self._counted)[:, None, None, None],
                counted,
                siblings,
            )
        positions = np.arange(len(self.open))
        counts, *targets = (
            histograms[:, positions[:, None], self._tried]
            if self._counts_all
            else histograms
        )
        targets = targets[0] if targets else counts * [0, 1]
        bin_sums = [
            counts.sum(-1),
            (counts * self._class_weights).sum(-1),
            (targets * self._class_weights).sum(-1),
        ]
        left = np.cumsum(bin_sums, axis=-1)
        total = left[..., -1:]
        right = total - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left[1]
                * right[1]
                * ((left[2] / left[1] - right[2] / right[1]) / total[1]) ** 2
            )
        is_valid = (
            (np.minimum(left[0], right[0]) >= self._leaf_rows)
            & np.isfinite(gains)
            & (self.depth < max_depth)
        )
        gains = np.where(is_valid, gains, 0).reshape(len(positions), -1)
        self.sums[self.open] = total[:, :, 0, 0].T

        positions = positions[gains.max(axis=1) > MIN_SPLIT_GAIN]
        nodes, (feature_slots, bins) = self.open[positions], np.divmod(
            gains[positions].argmax(axis=1), N_BINS
        )
        left_sums = left[:, positions, feature_slots, bins].T
        right_sums = right[:, positions, feature_slots, bins].T
        self.open = len(self.left) + np.arange(2 * len(nodes))
        self.feature[nodes], self.bin[nodes] = (
            self._tried[positions, feature_slots],
            bins,
        )
        self.left[nodes], self.gain[nodes] = self.open[::2], gains[positions].max(
            axis=1
        )
        padding = 0, len(self.open)
        self.feature, self.bin, self.gain = (
            np.pad(array, padding) for array in (self.feature, self.bin, self.gain)
        )
        self.left = np.append(self.left, self.open)
        self.sums = np.vstack(
            [self.sums, np.hstack([left_sums, right_sums]).reshape(-1, 3)]
        )
        self._tried, self._counted, self.depth = (
            self._draw_features(),
            self.open,
            self.depth + 1,
        )
        self._parents = None
        if self._counts_all and self.depth < max_depth:
            self._counted, self._parents = (
                self.open[::2] + (right_sums[:, 0] < left_sums[:, 0]),
                histograms[:, positions],
            )

    def merge_agreeing_leaves(self) -> None:
        """Prune sibling leaves that predict the same label, as MLlib's forests do."""
        predictions = self.means > 0.5
        for node, child in reversed(list(enumerate(self.left.tolist()))):
            if (
                child != node
                and self.left[child] == child
                and self.left[child + 1] == child + 1
            ):
                if predictions[child] == predictions[child + 1]:
                    self.left[node] = node


def _accumulate_block_histograms(
    block: tuple, request: tuple, draw: Callable, histograms: np.ndarray
) -> None:
    (block_id, cells), (seed, routes, nodes, feature_subsets) = block, request
    sample_counts = draw(np.random.default_rng([*seed, block_id + 1]), cells.shape[1])
    rows = np.flatnonzero(sample_counts > 0)
    positions = np.full(len(routes[0]), -1)
    positions[nodes] = np.arange(len(nodes))
    positions = positions[predict_leaf_nodes(routes, cells, rows)]
    if not (is_requested := positions >= 0).all():
        rows, positions = rows[is_requested], positions[is_requested]

    if feature_subsets is None:
        columns = (column.take(rows) for column in cells)
    else:
        columns = (
            cells.take(offsets[positions] + rows)
            for offsets in feature_subsets.T * cells.shape[1]
        )
    sample_counts = sample_counts.take(rows).astype(histograms.dtype)
    node_offsets = positions * N_CELLS
    for histogram, column in zip(histograms, columns):
        np.add.at(histogram, node_offsets + column, sample_counts)


def _count_labels(
    requests: Sequence[tuple], draw: Callable, blocks: Iterator[tuple]
) -> Iterator[list]:
    if not (blocks := list(blocks)):
        return
    tree_histograms = []
    n_features = len(blocks[0][1])
    for request in requests:
        *_, nodes, feature_subsets = request
        histograms = np.zeros(
            (
                n_features if feature_subsets is None else feature_subsets.shape[1],
                len(nodes) * N_CELLS,
            ),
            np.int32,
        )
        for block in blocks:
            _accumulate_block_histograms(block, request, draw, histograms)
        tree_histograms.append(
            histograms.reshape(1, -1, len(nodes), N_BINS, 2)
            .swapaxes(1, 2)
            .astype(float, order="C")
        )
    yield tree_histograms


def freeze_worker_gc() -> None:
    """Exclude a Python worker's loaded objects from garbage collection, once per process.

    Workers run GC after every task, and scanning imported libraries takes longer than building a level's histograms.
    """
    if gc.get_freeze_count() < 10_000:
        gc.collect()
        gc.freeze()


def _run_histogram_task(
    count: Callable, requests: Sequence[tuple], draw: Callable, blocks: Iterator[tuple]
) -> Iterator[list]:
    freeze_worker_gc()
    return count(requests, draw, blocks)


def _merge_histograms(totals: list, more: list) -> list:
    return [np.add(total, other, out=total) for total, other in zip(totals, more)]


def grow_trees(
    blocks: RDD,
    trees: Sequence[GrownTree],
    depth: int,
    draw: Callable,
    count: Callable = _count_labels,
) -> None:
    """Grow ``trees`` together, with one pass over all ``blocks`` per level.

    ``draw(random, n)`` returns a tree's sample count for each row of a block. ``count(requests, draw, blocks)``
    aggregates a task's blocks into lists of per-tree histograms; by default, the trees are fitted to the labels.
    """
    for _ in range(max(depth, 1)):
        trees = [tree for tree in trees if len(tree.open)]
        if not trees:
            return
        partials = blocks.mapPartitions(
            partial(
                _run_histogram_task, count, [tree.request() for tree in trees], draw
            )
        )
        totals = (
            partials.reduce(_merge_histograms)
            if blocks.getNumPartitions() <= DIRECT_TASKS
            else partials.treeReduce(_merge_histograms)
        )
        for tree, histograms in zip(trees, totals):
            tree.split(histograms, depth)


def _draw_bootstrap_counts(random: np.random.Generator, n_rows: int) -> np.ndarray:
    """Sample Poisson(1) counts using an inverse CDF lookup table."""
    scaled_cdf = np.rint(
        np.cumsum([2**16 / e / factorial(k) for k in range(10)])
    ).astype(int)
    lookup = np.arange(len(scaled_cdf), dtype=np.uint8).repeat(
        np.diff(scaled_cdf, prepend=0)
    )
    return lookup.take(random.integers(2**16, size=n_rows, dtype=np.uint16))


def grow_forest(
    rows: DataFrame,
    class_weights: np.ndarray,
    n_trees: int,
    depth: int,
    min_leaf_rows: int,
    seed: int,
) -> tuple[list[GrownTree], list[np.ndarray]]:
    """Train a random forest on all rows of ``label`` and ``features``, and return its trees and bin thresholds.

    Each tree uses its own bootstrap sample, and each node considers ``ceil(sqrt(n_features))`` candidate features.
    """
    if min(n_trees, min_leaf_rows) < 1 or depth < 0:
        raise ValueError(
            "a forest needs at least one tree, one row per leaf and a depth of 0 or more"
        )
    thresholds = compute_bin_thresholds(rows, class_weights)
    max_features = ceil(sqrt(len(thresholds)))
    trees = [
        GrownTree(
            [seed, tree_id], class_weights, len(thresholds), max_features, min_leaf_rows
        )
        for tree_id in range(n_trees)
    ]
    blocks = build_binned_blocks(rows, thresholds).persist(BLOCK_STORAGE)
    try:
        for start in range(0, n_trees, TREES_PER_PASS):
            grow_trees(
                blocks,
                trees[start : start + TREES_PER_PASS],
                depth,
                _draw_bootstrap_counts,
            )
    finally:
        blocks.unpersist()
    for tree in trees:
        tree.merge_agreeing_leaves()
    return trees, thresholds
