"""Tests for per-block subsampling and prediction in boosting rounds, using synthetic data."""

from unittest.mock import patch

import numpy as np

from ledgerloom.operators import boosting, trees
from ledgerloom.operators.packing import pack, predict_leaves, build_word_layout
from tests.test_packing import (
    SIZES,
    random_cells,
    random_routes,
    reference_leaf_indices,
)
from tests.test_trees import CLASS_WEIGHTS, make_low_cardinality_data


def test_subsampling_runs_once_per_block_every_three_rounds(spark, monkeypatch):
    df = make_low_cardinality_data(spark, 1)
    n_calls = spark.sparkContext.accumulator(0)
    original_subsamples = boosting._subsamples

    def subsamples_spy(*args):
        n_calls.add(1)
        return original_subsamples(*args)

    monkeypatch.setattr(boosting, "_subsamples", subsamples_spy)
    fitted_trees, _, _ = boosting.boost(df, CLASS_WEIGHTS, 5, 3, 0.3, 0.8, 0.75, 7)
    block_sizes = list(enumerate(df.select("id").rdd.glom().map(len).collect(), 1))
    assert n_calls.value == 2 * len(block_sizes)
    for round_index, tree in enumerate(fitted_trees):
        sample_masks = [
            np.random.default_rng([7, round_index, block]).random(size) < 0.8
            for block, size in block_sizes
        ]
        assert tree.sums[0, 0] == np.hstack(sample_masks).sum()


def test_batching_blocks_reduces_update_steps_without_changing_histograms(monkeypatch):
    rng = np.random.default_rng(3)
    layout = build_word_layout([np.arange(size - 1) for size in SIZES], 6)
    blocks = [
        (block_id, pack(layout, random_cells(rng, 99)), rng.normal(size=99), None)
        for block_id in range(9)
    ]
    latest_trees = [(random_routes(rng, 6), rng.normal(size=127))]
    request = trees.GrownTree([1], CLASS_WEIGHTS, len(SIZES), len(SIZES), 1).request()

    def compute_histogram():
        with patch.object(
            boosting, "_advanced", side_effect=boosting._advanced
        ) as step_spy:
            ((histogram,),) = boosting._compute_partition_histograms(
                layout,
                latest_trees,
                boosting._compute_pseudo_residuals,
                [request],
                lambda block: True,
                blocks,
            )
        return histogram.tolist(), step_spy.call_count

    batched_histogram, n_steps = compute_histogram()
    monkeypatch.setattr(boosting, "BLOCKS_PER_STEP", 1)
    assert n_steps == 3 and compute_histogram() == (batched_histogram, 9)


def test_unpacked_features_are_cached_across_trees():
    rng = np.random.default_rng(5)
    layout = build_word_layout([np.arange(size - 1) for size in SIZES], 6)
    cells, feature_cache = random_cells(rng, 500), {}
    for routes in (random_routes(rng, depth) for depth in (0, 1, 6, 6)):
        assert predict_leaves(
            layout, routes, pack(layout, cells), feature_cache
        ).tolist() == reference_leaf_indices(routes, cells)
    assert len(feature_cache) == 7 and all(
        (bins == cells[feature] // 2).all() for feature, bins in feature_cache.items()
    )
