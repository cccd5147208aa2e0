import numpy as np

from ledgerloom.operators import attribution
from ledgerloom.operators.attribution import Tree, with_contributions
from tests.building import make_df
from tests.test_attribution import N_FEATURES, brute_force_shapley, predict_row
from tests.test_branches import random_nodes_with_many_thresholds


def test_contributions_are_reused_for_rows_with_same_split_pattern(spark, monkeypatch):
    original_add = Tree.add_contributions

    def add_with_size_check(tree, totals, patterns, contributions):
        if patterns.shape[1] > 1024:
            raise AssertionError("works on every row and leaf")
        original_add(tree, totals, patterns, contributions)

    monkeypatch.setattr(Tree, "add_contributions", add_with_size_check)
    monkeypatch.setattr(attribution, "ROWS_PER_STEP", 15_000)
    rng = np.random.default_rng(7)
    nodes = random_nodes_with_many_thresholds(rng, 7)
    values = rng.integers(31, size=(5, N_FEATURES)).astype(float).tolist()
    background_df = make_df(
        spark, "id int, x array<double>", enumerate(values)
    ).coalesce(1)
    df = background_df.selectExpr("*", "explode(sequence(1, 5000))")
    actual = with_contributions(
        df, background_df, "x", [Tree.from_nodes(nodes, 1)]
    ).toPandas()

    expected = np.array(
        [
            brute_force_shapley(lambda row: predict_row(nodes, row), row, values)
            for row in values
        ]
    )
    assert len(actual) == 25_000 and actual.margin.tolist() == [
        predict_row(nodes, values[row_id]) for row_id in actual.id
    ]
    np.testing.assert_allclose(
        np.vstack(actual.contributions), expected[actual.id], atol=1e-12
    )
