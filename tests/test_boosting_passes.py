from unittest.mock import patch

from pyspark import RDD

from ledgerloom.operators import boosting
from tests.test_trees import CLASS_WEIGHTS, make_low_cardinality_data


def test_reusing_cached_rdd_across_rounds_produces_identical_trees(spark, monkeypatch):
    def run_boosting():
        with patch.object(
            RDD, "persist", autospec=True, side_effect=RDD.persist
        ) as persist_spy:
            fitted_trees, _, _ = boosting.boost(
                make_low_cardinality_data(spark, 1),
                CLASS_WEIGHTS,
                8,
                2,
                0.3,
                0.8,
                0.75,
                7,
            )
        return [tree.sums.tolist() for tree in fitted_trees], persist_spy.call_count

    tree_sums, n_persist_calls = run_boosting()
    assert n_persist_calls == 3
    monkeypatch.setattr(boosting, "ROUNDS_PER_CACHE", 1)
    assert run_boosting() == (tree_sums, 9)


def test_single_validation_pass_evaluates_multiple_rounds(spark):
    with patch.object(RDD, "sum", autospec=True, side_effect=RDD.sum) as sum_spy:
        fitted_trees, _, _ = boosting.boost(
            make_low_cardinality_data(spark, 1),
            CLASS_WEIGHTS,
            10,
            1,
            0.05,
            1,
            1,
            0,
            make_low_cardinality_data(spark, 2),
        )
    assert (len(fitted_trees), sum_spy.call_count) == (10, 2)
