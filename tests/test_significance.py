"""Test ROC AUC comparisons against a brute-force pairwise reference on synthetic data."""

import numpy as np
import pytest

from ledgerloom.operators.significance import compare_auc_to_champion
from ledgerloom.plans.credit import jobs
from ledgerloom.sources.store import StoredTable
from tests.building import make_df

SCORED_SCHEMA = "model string, id bigint, label int, score double"


def pairwise_concordance(labels, scores):
    """Score each positive-negative pair: 1 if concordant, 0.5 if tied, 0 if discordant."""
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2


def standard_error(concordance):
    return np.sqrt(
        sum(
            means.var(ddof=1) / len(means)
            for means in (concordance.mean(axis=0), concordance.mean(axis=1))
        )
    )


def test_aucs_and_standard_errors_match_pairwise_reference_on_shared_rows(
    spark, tmp_path
):
    rng = np.random.default_rng(5)
    labels = (rng.random(200) < 0.3).astype(int)
    signal_weights = {"in use": 0.2, "better": 0.45, "alike": 0.2}
    scores = {
        name: np.round(weight * labels + (1 - weight) * rng.random(200), 1)
        for name, weight in signal_weights.items()
    }
    row_counts = {"in use": 200, "better": 200, "alike": 120}
    rows = [
        (name, n, int(labels[n]), float(scores[name][n]))
        for name, size in row_counts.items()
        for n in range(size)
    ]
    rows += [("apart", 999, 1, 0.5), ("one row", 0, int(labels[0]), 0.5)]
    StoredTable(spark, f"{tmp_path}/test_scores").replace(
        make_df(spark, SCORED_SCHEMA, rows)
    )

    result = jobs.compare_models(
        spark, str(tmp_path), champion="in use", confidence=0.99
    )
    rows_by_model = {row.model: row for row in result.rows.collect()}
    for name, size in row_counts.items():
        challenger_pairs, champion_pairs = (
            pairwise_concordance(labels[:size], scores[model][:size])
            for model in (name, "in use")
        )
        auc_diff = (challenger_pairs - champion_pairs).mean()
        diff_se = standard_error(challenger_pairs - champion_pairs)
        auc_stats = (
            size,
            labels[:size].sum(),
            challenger_pairs.mean(),
            standard_error(challenger_pairs),
            champion_pairs.mean(),
        )
        confidence_interval = (
            auc_diff - 2.5758293 * diff_se,
            auc_diff + 2.5758293 * diff_se,
        )
        assert rows_by_model[name][2:-1] == pytest.approx(
            (*auc_stats, auc_diff, diff_se, *confidence_interval)
        )
    significance_by_model = {
        name: row.significant for name, row in rows_by_model.items()
    }
    assert significance_by_model == {
        "in use": False,
        "better": True,
        "alike": False,
        "one row": None,
    }
    assert result.report["n_better"] == 1
    with pytest.raises(ValueError, match="no model"):
        jobs.compare_models(spark, str(tmp_path), champion="unknown")


def test_empty_input_returns_no_rows(spark):
    assert compare_auc_to_champion(make_df(spark, SCORED_SCHEMA, [])).collect() == []
