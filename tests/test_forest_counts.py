from unittest.mock import Mock

import numpy as np
import pytest

from ledgerloom.operators import trees
from tests.test_packing import (
    SIZES,
    random_cells,
    random_routes,
    reference_leaf_indices,
)


@pytest.mark.parametrize("depth", [0, 3, 7, 8, 11])
def test_predicted_leaf_nodes_match_reference_at_any_depth(depth):
    rng = np.random.default_rng(depth)
    routes = random_routes(rng, depth)
    cells = random_cells(rng, 900)
    assert (
        trees.predict_leaf_nodes(routes, cells, np.arange(0, 900, 2)).tolist()
        == reference_leaf_indices(routes, cells)[::2]
    )


def test_task_aggregates_blocks_into_one_histogram_per_tree():
    rng, results = np.random.default_rng(1), []
    blocks = [(block_id, random_cells(rng, 500)) for block_id in range(3)]

    def fake_map_partitions(partition_fn):
        results.extend(partition_fn(iter(blocks)))
        return Mock(reduce=lambda reduce_fn: results[0])

    tree = trees.GrownTree([1], np.ones(2), len(SIZES), 3, 1)
    trees.grow_trees(
        Mock(mapPartitions=fake_map_partitions, getNumPartitions=lambda: 1),
        [tree],
        1,
        lambda _, n: np.full(n, 2),
    )
    assert len(results) == 1
    assert tree.sums[0].tolist() == [
        3000,
        3000,
        2 * sum(int((cells[0] % 2).sum()) for _, cells in blocks),
    ]
