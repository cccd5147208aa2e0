import numpy as np
import pytest

from ledgerloom.operators.attribution import BOXES_PER_BRANCH, Tree, split_into_branches
from tests.test_attribution import N_FEATURES, random_nodes, predict_row


def random_nodes_with_many_thresholds(rng, depth):
    return {
        index: node | {"threshold": float(rng.integers(30))}
        for index, node in random_nodes(rng, depth).items()
    }


@pytest.mark.parametrize("depth", [0, 2, 7])
def test_branch_pattern_counts_and_outputs_match_full_tree(depth):
    rng = np.random.default_rng(depth)
    nodes = random_nodes_with_many_thresholds(rng, depth)
    columns = rng.integers(31, size=(N_FEATURES, 2000)).astype(float)
    tree = Tree.from_nodes(nodes, 1)
    branches = list(split_into_branches(tree))
    assert (
        len(branches) <= max(len(tree.values) // 8, 1)
        and max(branch.n_boxes for branch in branches) <= BOXES_PER_BRANCH
    )

    actual = np.hstack(
        [
            branch.pattern_counts(
                np.bincount(branch.boxes(columns), minlength=branch.n_boxes)
            )
            for branch in branches
        ]
    )
    expected = np.bincount(
        tree.cells(tree.patterns(columns)).ravel(),
        minlength=len(tree.values) << tree.depth,
    )
    np.testing.assert_array_equal(actual, expected)
    outputs = sum(
        branch.tree.output(branch.patterns())[branch.boxes(columns)]
        for branch in branches
    )
    assert outputs.tolist() == [predict_row(nodes, row) for row in columns.T]
