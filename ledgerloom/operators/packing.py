"""Bit-pack binned features into words, so that one addition per word counts a row for all of its features.

The least significant bit of every word holds the row's label. Per-feature histograms are then marginalised from each
word's joint histogram, at a cost independent of the row count.
"""

import sys
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark import cloudpickle

from ledgerloom.operators.trees import N_BINS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BIN_BITS = (N_BINS - 1).bit_length()
# Deeper trees have too many nodes to keep a joint histogram of bin pairs per node.
MAX_PAIRED_DEPTH = 8

# (word index, bit offset, bit width) for each feature.
Layout = Sequence[tuple[int, int, int]]


def build_word_layout(bin_edges: Sequence[np.ndarray], depth: int) -> Layout:
    """Assign features to words by bit width, using first-fit decreasing."""
    capacity = 1 + BIN_BITS * (2 if depth <= MAX_PAIRED_DEPTH else 1)
    layout, used_bits = {}, [1] * len(bin_edges)
    for feature in sorted(
        range(len(bin_edges)), key=lambda feature: -len(bin_edges[feature])
    ):
        width = len(bin_edges[feature]).bit_length()
        word = next(
            word for word, bits in enumerate(used_bits) if bits + width <= capacity
        )
        layout[feature] = word, used_bits[word], width
        used_bits[word] += width
    return [layout[feature] for feature in range(len(bin_edges))]


def pack(layout: Layout, cells: np.ndarray) -> np.ndarray:
    """Pack the cells of a binned block into a matrix of shape ``(n_words, n_rows)``."""
    words = np.tile((cells[0] & 1).astype(np.uint16), (max(layout)[0] + 1, 1))
    for (word, shift, _), column in zip(layout, cells):
        words[word] |= (column >> 1).astype(np.uint16) << shift
    return words


def predict_leaves(
    layout: Layout, routes: tuple, words: np.ndarray, bin_cache: dict | None = None
) -> np.ndarray:
    """Return each row's leaf index, following the ``routes`` of a ``GrownTree``.

    One vectorised comparison per node is faster than a per-row feature lookup at each level. Calls on the same
    ``words`` may share ``bin_cache``, which stores the bins of already unpacked features as one byte per row.
    """
    nodes = list(zip(*(array.tolist() for array in routes[:3])))
    leaves = _predict_subtree_leaves(
        0, nodes, layout, words, {} if bin_cache is None else bin_cache
    )
    return leaves if leaves.ndim else np.full(words.shape[1], leaves)


def _predict_subtree_leaves(
    node: int,
    nodes: Sequence[tuple],
    layout: Layout,
    words: np.ndarray,
    bin_cache: dict,
) -> np.ndarray:
    """Return each row's leaf index in the subtree rooted at ``node``, or a scalar if ``node`` is a leaf."""
    feature, last_left_cell, child = nodes[node]
    if child == node:
        return np.min_scalar_type(len(nodes)).type(node)
    if feature not in bin_cache:
        word, shift, width = layout[feature]
        bin_cache[feature] = (words[word] >> shift).astype(np.uint8) & (2**width - 1)
    left = _predict_subtree_leaves(child, nodes, layout, words, bin_cache)
    right = _predict_subtree_leaves(child + 1, nodes, layout, words, bin_cache)
    goes_right = (bin_cache[feature] > last_left_cell // 2).view(np.uint8)
    if not left.ndim and not right.ndim:
        return goes_right + left
    right ^= left
    right *= goes_right
    right ^= left
    return right


def compute_histograms(
    layout: Layout, n_nodes: int, batches: Iterable[tuple]
) -> np.ndarray:
    """Compute counts and target sums by node, feature, bin and label from ``(words, nodes, targets)`` batches."""
    n_codes = 1 << max(shift + width for _, shift, width in layout)
    # Complex values accumulate the count (real part) and the target (imaginary part) in one addition.
    joint_histograms = np.zeros((max(layout)[0] + 1, n_nodes * n_codes), complex)
    for words, nodes, targets in batches:
        offsets = nodes.astype(np.min_scalar_type(joint_histograms.shape[1])) * n_codes
        addends = np.ones(len(nodes), complex)
        addends.imag = targets
        for histogram, column in zip(joint_histograms, words):
            np.add.at(histogram, (offsets + column).astype(np.intp), addends)

    by_code = [
        histogram.reshape(n_nodes, -1, 2).swapaxes(0, 1).copy()
        for histogram in joint_histograms
    ]
    histograms = np.zeros((n_nodes, len(layout), N_BINS, 2), complex)
    for feature, (word, shift, width) in enumerate(layout):
        by_low_bits = by_code[word].reshape(-1, n_nodes << (shift + width)).sum(axis=0)
        histograms[:, feature, : 2**width] = (
            by_low_bits.reshape(2**width, -1, n_nodes, 2).sum(axis=1).swapaxes(0, 1)
        )
    return np.array([histograms.real, histograms.imag])
