"""Test ONNX inference against a NumPy reference implementation of the same model."""

import re

import numpy as np
import pytest

from ledgerloom.operators.tone import PROBABILITY_COLUMNS, TONES, PretrainedToneModel
from ledgerloom.plans.policy.jobs import score_tones
from ledgerloom.sources.onnx_models import text_classifier_loader
from tests.building import make_df, write_source_table, collect_sorted_tuples
from tests.onnx_stand_in import token_logits, write_model

VALENCES = {"good": 2.0, "bad": -3.0}


def expected_tone_probabilities(text, max_tokens):
    logits = [
        token_logits(VALENCES.get(token, 0))
        for token in re.findall(r"\w+|[^\w\s]+", text.lower())
    ]
    windows = [
        logits[start : start + max_tokens]
        for start in range(0, len(logits), max_tokens)
    ]
    exp_logits = np.exp([np.sum(window, axis=0) for window in windows])
    neutral, positive, negative = np.average(
        exp_logits / exp_logits.sum(axis=1, keepdims=True), 0, [*map(len, windows)]
    )
    return positive, negative, neutral


def test_texts_exceeding_max_tokens_are_scored_without_truncation(spark, tmp_path):
    write_model(spark, str(tmp_path), VALENCES)
    texts = [
        "Good.",
        "x " * 8 + "bad bad bad",
        "good " * 16,
        "bad, good and more words than fit in one window",
    ]
    model = PretrainedToneModel(
        text_classifier_loader(spark, str(tmp_path), TONES, max_tokens=8)
    )
    for row in model.score(
        make_df(spark, "text string", zip(texts)).coalesce(1), "text"
    ).collect():
        assert [row[name] for name in PROBABILITY_COLUMNS] == pytest.approx(
            expected_tone_probabilities(row.text, 8), abs=1e-6
        )


def test_statement_score_is_mean_of_chunk_scores(spark, tmp_path):
    write_model(spark, f"{tmp_path}/model", VALENCES)
    texts = ["good " * 5 + "x " * 395 + "bad " * 20, "short", None]
    data_dir = write_source_table(
        tmp_path,
        "statements",
        [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
    )
    scored_row, *unscored_rows = collect_sorted_tuples(
        score_tones(spark, data_dir, f"{tmp_path}/out", f"{tmp_path}/model").rows
    )
    expected = np.mean(
        [
            expected_tone_probabilities("good " * 5 + "x " * 395, 512),
            expected_tone_probabilities("bad " * 20, 512),
        ],
        axis=0,
    )
    assert scored_row[2:5] == pytest.approx(expected, abs=1e-4) and (
        scored_row[1],
        *scored_row[5:],
    ) == (2, 0, "Dovish")
    assert unscored_rows == [
        (1, 0, None, None, None, 0, None),
        (2, 0, None, None, None, 0, None),
    ]


def test_rejects_model_too_large_to_broadcast(spark, tmp_path):
    write_model(spark, str(tmp_path), VALENCES)
    with pytest.raises(ValueError, match="at most 100"):
        text_classifier_loader(spark, str(tmp_path), TONES, max_bytes=100)
