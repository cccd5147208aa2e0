"""Gradient boosting with logistic loss (Friedman, 2002) on binned blocks, following MLlib's ``GBTClassifier``.

The first tree is fitted to the labels encoded as -1 and 1 and has weight 1. Each later tree is fitted to the
pseudo-residuals and weighted by the learning rate. A row's margin, the weighted sum of the trees, is half its log-odds.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing
from functools import partial
from itertools import islice
from math import ceil, inf

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

from ledgerloom.operators.packing import (
    Layout,
    compute_histograms,
    pack,
    predict_leaves,
    build_word_layout,
)
from ledgerloom.operators.trees import (
    BLOCK_STORAGE,
    GrownTree,
    build_binned_blocks,
    compute_bin_thresholds,
    freeze_worker_gc,
    grow_trees,
)
from ledgerloom.sources.workspace import get_shared_dir

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDS_PER_CHECKPOINT = 20
# Re-caching all blocks costs more than applying the latest few trees to the rows used in a histogram pass.
ROUNDS_PER_CACHE = 3
# Each tree level uses only a few rows per block, so batch this many blocks when applying the latest trees.
BLOCKS_PER_STEP = 4
# Rounds evaluated per pass over the validation set. Trees grown past the early stopping round are discarded.
ROUNDS_PER_VALIDATION = 8
# Gradients are quantized to multiples of this value, so their sums do not depend on summation order.
GRADIENT_QUANTUM = 2.0**-24


def _signed_labels(words: np.ndarray, margins: np.ndarray) -> np.ndarray:
    return 2.0 * (words[0] & 1) - 1


def _compute_pseudo_residuals(words: np.ndarray, margins: np.ndarray) -> np.ndarray:
    return (
        np.rint(
            (_signed_labels(words, margins) - np.tanh(margins)) * (2 / GRADIENT_QUANTUM)
        )
        * GRADIENT_QUANTUM
    )


def _subsamples(
    share: float, seed: int, first_round: int, number: int, n_rows: int
) -> list[np.ndarray]:
    """Return bit-packed row sampling masks for block ``number``, one per round until it is re-cached."""
    seeds = (
        [seed % 2**64, first_round + offset, number + 1]
        for offset in range(ROUNDS_PER_CACHE)
    )
    return [
        np.packbits(np.random.default_rng(round_seed).random(n_rows) < share)
        for round_seed in seeds
    ]


def _get_sample_mask(turn: int, block: tuple) -> np.ndarray:
    _, _, margins, sample_masks = block
    return np.unpackbits(sample_masks[turn], count=len(margins)).view(bool)


def _advanced(
    layout: Layout, latest: Sequence[tuple], words: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return the margins after applying the ``latest`` trees, each given as a ``(routes, outputs)`` pair."""
    unpacked = {}
    for routes, outputs in latest:
        margins = margins + outputs.take(
            predict_leaves(layout, routes, words, unpacked)
        )
    return margins


def _compute_partition_histograms(
    layout: Layout,
    latest: Sequence[tuple],
    targets: Callable,
    requests: Sequence[tuple],
    draw: Callable,
    blocks: Iterator[tuple],
) -> Iterator[list]:
    ((_, routes, node_ids, _),) = requests
    node_to_slot = np.full(
        len(routes[0]), len(node_ids), np.min_scalar_type(len(node_ids))
    )
    node_to_slot[node_ids], blocks = np.arange(len(node_ids)), iter(blocks)

    def select_rows(block: tuple) -> tuple:
        _, words, margins, _ = block
        slots = node_to_slot.take(predict_leaves(layout, routes, words))
        row_indices = np.flatnonzero(draw(block) & (slots < len(node_ids)))
        return (
            words.take(row_indices, axis=1),
            slots.take(row_indices),
            margins.take(row_indices),
        )

    def iter_batches() -> Iterator[tuple]:
        while chunks := [
            select_rows(block) for block in islice(blocks, BLOCKS_PER_STEP)
        ]:
            words, slots, margins = map(np.hstack, zip(*chunks))
            yield words, slots, targets(
                words, _advanced(layout, latest, words, margins)
            )

    yield [compute_histograms(layout, len(node_ids), iter_batches())]


def _update_block_margins(
    layout: Layout,
    latest: Sequence[tuple],
    draws: Callable | None,
    blocks: Iterator[tuple],
) -> Iterator[tuple]:
    freeze_worker_gc()
    for block_id, words, margins, *_ in blocks:
        yield block_id, words, _advanced(
            layout, latest, words, margins
        ), draws and draws(block_id, len(margins))


def _sum_weights_and_losses(
    layout: Layout, latest: Sequence[tuple], class_weights: np.ndarray, block: tuple
) -> np.ndarray:
    _, words, margins, _ = block
    weights = class_weights[words[0] & 1]
    labels = _signed_labels(words, margins)
    sums = [weights.sum()]
    for tree in latest:
        margins = _advanced(layout, [tree], words, margins)
        sums.append(2 * (weights * np.logaddexp(0, -2 * labels * margins)).sum())
    return np.array(sums)


class _MarginCache:
    """Cached ``blocks`` with per-row margins, plus the ``latest`` trees not yet applied to those margins.

    If ``draws(first_round, number, n_rows)`` is given, each block also stores its sampling masks for the upcoming
    rounds, so they are generated once and reused at every tree level.
    """

    def __init__(
        self,
        rows: DataFrame,
        thresholds: Sequence[np.ndarray],
        layout: Layout,
        draws: Callable | None = None,
    ):
        get_shared_dir(rows.sparkSession)
        self.latest = ()
        self._layout = layout
        self._cached = []
        self._n_unsaved = 0
        self._draws, self._n_trees = draws, 0
        packed = build_binned_blocks(rows, thresholds).mapValues(partial(pack, layout))
        self._keep(packed.map(lambda block: (*block, np.zeros(block[1].shape[1]))))

    def _keep(self, blocks: RDD) -> None:
        sampler = self._draws and partial(self._draws, self._n_trees)
        blocks = blocks.mapPartitions(
            partial(_update_block_margins, self._layout, self.latest, sampler)
        )
        self.blocks = blocks.persist(BLOCK_STORAGE)
        self._cached.append(blocks)
        if len(self._cached) > 2:
            self._cached.pop(0).unpersist()

    def add(self, tree: GrownTree, weight: float) -> None:
        self.latest += ((tree.routes(), weight * tree.means),)
        self._n_trees += 1

    def advance(self) -> None:
        """Apply the latest trees to the cached margins. The blocks must be materialized between calls."""
        self._keep(self.blocks)
        self.latest, self._n_unsaved = (), self._n_unsaved + len(self.latest)
        if self._n_unsaved >= ROUNDS_PER_CHECKPOINT:
            self._n_unsaved = 0
            self.blocks.checkpoint()
            # A mapped RDD references all its ancestors, which would prevent Spark from cleaning up their checkpoints.
            self.blocks = self.blocks.context.union([self.blocks])

    def losses(self, class_weights: np.ndarray) -> list[float]:
        """Return the weighted mean loss after each of the latest trees."""
        weight, *losses = self.blocks.map(
            partial(_sum_weights_and_losses, self._layout, self.latest, class_weights)
        ).sum()
        return [loss / weight for loss in losses]

    def close(self) -> None:
        for blocks in self._cached:
            blocks.unpersist()


def _find_best_round(losses: Sequence[float], least_gain: float) -> tuple[int, bool]:
    """Return the number of rounds to keep and whether to stop early.

    Early stopping triggers when a round's relative loss improvement is below ``least_gain``.
    """
    best_loss, best_round = inf, len(losses)
    for n_rounds, loss in enumerate(losses, 1):
        if best_loss - loss < least_gain * max(loss, 0.01):
            return best_round, True
        if loss < best_loss:
            best_loss, best_round = loss, n_rounds
    return best_round, False


def boost(
    rows: DataFrame,
    class_weights: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
    row_share: float,
    feature_share: float,
    seed: int,
    validation: DataFrame | None = None,
    least_gain: float = 0.0,
) -> tuple[list[GrownTree], list[np.ndarray], list[float]]:
    """Train boosted trees on ``label`` and ``features``, and return the trees, bin thresholds and tree weights.

    Each tree samples a ``row_share`` fraction of the rows, and each node a ``feature_share`` fraction of the features.
    If ``validation`` is given, the ensemble ends before the first tree whose relative improvement in validation loss is
    below ``least_gain``.
    """
    if (
        n_trees < 1
        or depth < 0
        or not all(0 < rate <= 1 for rate in (learning_rate, row_share, feature_share))
    ):
        raise ValueError(
            "boosting needs a tree, a depth of 0 or more, and a rate and shares above 0 and up to 1"
        )
    thresholds = compute_bin_thresholds(rows, class_weights)
    layout = build_word_layout(thresholds, depth)
    sampler = partial(_subsamples, row_share, seed)
    trees = []
    weights = []
    losses = []
    best_round = n_trees
    with ExitStack() as stack:
        train = stack.enter_context(
            closing(_MarginCache(rows, thresholds, layout, sampler))
        )
        val = (
            None
            if validation is None
            else stack.enter_context(
                closing(_MarginCache(validation, thresholds, layout))
            )
        )
        for round_idx in range(n_trees):
            tree = GrownTree(
                [seed, round_idx],
                class_weights,
                len(thresholds),
                ceil(feature_share * len(thresholds)),
                1,
            )
            histogram_fn = partial(
                _compute_partition_histograms,
                layout,
                train.latest,
                _compute_pseudo_residuals if round_idx else _signed_labels,
            )
            grow_trees(
                train.blocks,
                [tree],
                depth,
                partial(_get_sample_mask, len(train.latest)),
                histogram_fn,
            )
            trees.append(tree)
            weights.append(learning_rate if round_idx else 1.0)
            train.add(tree, weights[-1])
            if len(train.latest) == ROUNDS_PER_CACHE:
                train.advance()
            if val:
                val.add(tree, weights[-1])
                if len(val.latest) == ROUNDS_PER_VALIDATION or len(trees) == n_trees:
                    losses += val.losses(class_weights)
                    best_round, should_stop = _find_best_round(losses, least_gain)
                    if should_stop:
                        break
                    val.advance()
    return trees[:best_round], thresholds, weights[:best_round]
