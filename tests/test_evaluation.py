from math import nextafter

import numpy as np
import pytest

from ledgerloom.operators import evaluation
from tests.building import make_df, collect_sorted_tuples

SCHEMA = "model string, label int, score double"
EXAMPLE = [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)]


def test_ranking_metrics_match_hand_computed_values(spark):
    scores_df = make_df(
        spark, SCHEMA, [*EXAMPLE, ("negative", 0, 0.3), ("positive", 1, 0.3)]
    )
    metrics = collect_sorted_tuples(evaluation.compute_ranking_metrics(scores_df))
    assert metrics[0] == pytest.approx(("m", 4, 2, 0.75, 5 / 6, 0.5))
    assert metrics[1:] == [
        ("negative", 1, 0, None, None, None),
        ("positive", 1, 1, None, 1.0, None),
    ]


def test_cost_sweep_matches_hand_computed_values(spark):
    sweep_df = evaluation.cost_sweep(
        make_df(spark, SCHEMA, EXAMPLE), evaluation.CostModel()
    )
    assert collect_sorted_tuples(sweep_df.filter("threshold_pct = 50")) == [
        ("m", 50, 1, 0, 1, 2, 1.0, 0.5, 22_700, 22_300)
    ]


def test_flags_scores_at_threshold_but_not_just_below(spark):
    thresholds = [pct / 100 for pct in range(1, 101)]
    rows = [("m", 1, score) for score in thresholds] + [
        ("m", 0, nextafter(score, 0)) for score in thresholds
    ]
    sweep = evaluation.cost_sweep(
        make_df(spark, SCHEMA, rows), evaluation.CostModel()
    ).collect()
    flagged_counts = {row.threshold_pct: (row.tp, row.fp) for row in sweep}
    assert flagged_counts == {pct: (101 - pct, 100 - pct) for pct in range(10, 91)}


def test_estimated_auc_is_close_to_exact_across_score_distributions(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(20_000) < 0.2).astype(int)
    base_scores = (rng.random(20_000) + 0.4 * labels) / 1.4
    distributions = {
        "smooth": base_scores,
        "tied": base_scores.round(1),
        "narrow": 0.5 + base_scores * 1e-9,
        "hot": np.maximum(base_scores, 0.5),
    }
    rows = [
        (name, *pair)
        for name, scores in distributions.items()
        for pair in zip(labels.tolist(), scores.tolist())
    ]
    scores_df = make_df(spark, SCHEMA, [*rows, ("one_class", 1, 0.2)]).repartition(5)
    exact = {
        row.model: (row.n, row.n_positive, row.roc_auc)
        for row in evaluation.compute_ranking_metrics(scores_df).collect()
    }
    for model, *estimate, _ in evaluation.estimate_auc(scores_df).collect():
        assert estimate == pytest.approx(exact.pop(model), abs=0.0012)
    assert not exact
