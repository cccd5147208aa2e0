"""Correlation tests whose values span many bands."""

import numpy as np
import pandas as pd
import pytest

from ledgerloom.operators import correlation
from tests.building import make_df


def test_ranks_across_bands_without_checkpointing_joined_pairs(
    spark, huge, monkeypatch
):
    rng = np.random.default_rng(2)
    xs = [
        [None, 1e6, 1e6 + round(rng.normal(), 1)][choice]
        for choice in rng.integers(3, size=400)
    ]
    observation_rows = [("m", int(rng.integers(30)), x) for x in xs]
    outcome_rows = [
        ("m", day, ticker, float(rng.integers(9)))
        for day in range(30)
        for ticker in "ab"
        if rng.random() < 0.8
    ]
    observations_df = make_df(
        spark, "market string, day int, x double", observation_rows
    )
    outcomes_df = make_df(
        spark, "market string, day int, ticker string, y double", outcome_rows
    )

    checkpointed_columns = []
    original_checkpoint = type(outcomes_df).checkpoint
    monkeypatch.setattr(
        type(outcomes_df),
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or original_checkpoint(df),
    )
    monkeypatch.setattr(correlation, "VALUES_PER_BAND", 7)
    result_df = correlation.correlation_tests(
        observations_df,
        outcomes_df,
        ["market", "day"],
        ["market", "ticker"],
        ["x"],
        "y",
    )
    actual = {
        row.ticker: (row.n, row.pearson_r, row.spearman_r)
        for row in result_df.collect()
    }
    assert "ticker" not in checkpointed_columns

    pairs = pd.DataFrame(observation_rows, columns=observations_df.columns).merge(
        pd.DataFrame(outcome_rows, columns=outcomes_df.columns)
    )
    for ticker, group in pairs.dropna().groupby("ticker"):
        assert actual[ticker] == pytest.approx(
            (len(group), group.x.corr(group.y), group.x.rank().corr(group.y.rank()))
        )
