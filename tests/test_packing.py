import numpy as np
import pytest

from ledgerloom.operators.packing import (
    compute_histograms,
    pack,
    predict_leaves,
    build_word_layout,
)
from ledgerloom.operators.trees import N_BINS, N_CELLS

SIZES = [32, 2, 17, 1, 32, 5, 3, 11]


def random_cells(rng, n_rows):
    bins = np.array([rng.integers(size, size=n_rows) for size in SIZES])
    return (2 * bins + rng.integers(2, size=n_rows)).astype(np.uint8)


def random_routes(rng, depth):
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_leaf = (nodes >= 2**depth - 1) | ((nodes > 6) & (rng.random(len(nodes)) < 0.1))
    feature = rng.choice(np.flatnonzero(np.array(SIZES) > 1), len(nodes))
    split_threshold = np.where(
        is_leaf, N_CELLS, 2 * rng.integers(np.array(SIZES)[feature] - 1) + 1
    )
    return (
        feature,
        split_threshold.astype(np.uint8),
        np.where(is_leaf, nodes, 2 * nodes + 1),
        depth,
    )


def reference_leaf_indices(routes, cells):
    feature, split_threshold, left_child, depth = routes
    nodes = np.zeros(cells.shape[1], int)
    for _ in range(depth):
        nodes = left_child[nodes] + (
            cells[feature[nodes], np.arange(len(nodes))] > split_threshold[nodes]
        )
    return nodes.tolist()


@pytest.mark.parametrize(
    "depth, n_nodes, n_words", [(1, 1, 3), (7, 32, 3), (8, 64, 3), (10, 256, 5)]
)
def test_packed_histograms_and_leaves_match_unpacked_reference(depth, n_nodes, n_words):
    rng = np.random.default_rng(depth)
    layout = build_word_layout([np.arange(size - 1) for size in SIZES], depth)
    cells = random_cells(rng, 900)
    nodes = rng.integers(n_nodes, size=900)
    targets = rng.integers(-9, 9, 900) / 4
    words = pack(layout, cells)
    routes = random_routes(rng, depth)
    assert len(words) == n_words and predict_leaves(
        layout, routes, words
    ).tolist() == reference_leaf_indices(routes, cells)

    expected = np.zeros((2, n_nodes, len(SIZES), N_BINS, 2))
    for feature, column in enumerate(cells):
        for histogram, weights in zip(expected, (1, targets)):
            np.add.at(histogram, (nodes, feature, column // 2, column % 2), weights)
    batches = [
        (words[:, rows], nodes[rows], targets[rows])
        for rows in (slice(400), slice(0), slice(400, None))
    ]
    np.testing.assert_array_equal(
        compute_histograms(layout, n_nodes, batches), expected
    )
