import tracemalloc
from itertools import permutations

import numpy as np

from ledgerloom.operators.attribution import (
    Tree,
    with_contributions,
    with_staged_margins,
)
from tests.building import column, make_df

N_FEATURES = 5


def random_nodes(rng, depth):
    """Generate a random tree with repeated split features, some shallow leaves and no splits on the last feature."""
    nodes = {}
    for index in range(2 ** (depth + 1) - 1):
        is_leaf = index >= 2**depth - 1 or (index > 2 and rng.random() < 0.2)
        nodes[index] = {
            "value": rng.normal(),
            "left": -1 if is_leaf else 2 * index + 1,
            "right": 2 * index + 2,
            "feature": int(rng.integers(N_FEATURES - 1)),
            "threshold": float(rng.integers(4)),
        }
    return nodes


def predict_row(nodes, row):
    node = nodes[0]
    while node["left"] >= 0:
        node = nodes[
            node["left"] if row[node["feature"]] <= node["threshold"] else node["right"]
        ]
    return node["value"]


def brute_force_shapley(predict, row, background):
    totals = np.zeros(N_FEATURES)
    orderings = list(permutations(range(N_FEATURES)))
    for background_row in background:
        for ordering in orderings:
            hybrid_row = list(background_row)
            for feature in ordering:
                previous_prediction = predict(hybrid_row)
                hybrid_row[feature] = row[feature]
                totals[feature] += predict(hybrid_row) - previous_prediction
    return totals / len(orderings) / len(background)


def test_contributions_and_staged_margins_match_brute_force(spark):
    rng = np.random.default_rng(5)
    ensemble = [random_nodes(rng, depth) for depth in (0, 1, 3, 5)]
    rows, background = (
        rng.integers(5, size=(n, N_FEATURES)).astype(float).tolist() for n in (6, 9)
    )

    def predict(row):
        return sum(0.5 * predict_row(nodes, row) for nodes in ensemble)

    def make_features_df(values):
        return make_df(spark, "id int, x array<double>", enumerate(values)).repartition(
            12
        )

    trees = [Tree.from_nodes(nodes, 0.5) for nodes in ensemble]
    explanations = sorted(
        with_contributions(
            make_features_df(rows), make_features_df(background), "x", trees
        ).collect()
    )
    for row, actual in zip(rows, explanations, strict=True):
        np.testing.assert_allclose(
            actual.contributions,
            brute_force_shapley(predict, row, background),
            atol=1e-12,
        )
        np.testing.assert_allclose(
            [actual.margin, actual.base_value],
            [predict(row), np.mean([*map(predict, background)])],
        )
        assert actual.contributions[-1] == 0

    staged_margins = column(
        with_staged_margins(make_features_df(rows), "x", trees, [1, 4]), "margins", "id"
    )
    np.testing.assert_allclose(
        staged_margins,
        [[0.5 * predict_row(ensemble[0], row), predict(row)] for row in rows],
    )


def test_add_contributions_does_not_allocate_row_by_leaf_matrix():
    rng = np.random.default_rng(3)
    tree = Tree.from_nodes(random_nodes(rng, 6), 1)
    columns = rng.uniform(0, 4, (N_FEATURES, 20_000))
    patterns = tree.patterns(columns)
    totals = np.zeros(columns.shape)
    contribution_table = (
        rng.normal(size=(len(tree.values), 1 << tree.depth, tree.depth))
        * (tree.paths > 0)[:, None]
    )
    tracemalloc.start()
    try:
        tree.add_contributions(totals, patterns, contribution_table)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    by_condition = contribution_table.reshape(-1, tree.depth)[tree.cells(patterns)]
    expected = np.einsum(
        "lrc,lcf->fr", by_condition, np.eye(N_FEATURES)[tree.feature[tree.paths]]
    )
    np.testing.assert_allclose(totals, expected, atol=1e-12)
    assert peak_bytes < totals.nbytes
