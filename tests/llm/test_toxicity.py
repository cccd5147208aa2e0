"""Tests for toxicity scoring. The insults are made-up words."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgerloom.llm.chain import compute_marginals
from ledgerloom.llm.toxicity import fit_toxicity, with_toxicity
from ledgerloom.llm.training import SampleLimit, collect_labelled_sample
from tests.building import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = [
    "grox",
    "Zwyk!",
    *(
        f"qüxx{ending}"
        for ending in ("a", "en", "ig", "or", "ling", "isch", "ote", "um")
    ),
]


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(coupling):
    offsets = np.array([0, 0, 1, 8, 8, 14])
    unary_scores = np.random.default_rng(0).normal(0, 3, 14)
    unary_marginals, pairwise_marginals = compute_marginals(
        unary_scores, offsets, coupling
    )
    for start, stop in ((0, 1), (1, 8), (8, 14)):
        tags = np.array(list(product((0, 1), repeat=stop - start)))
        pair_indicators = np.pad(tags[:, 1:] * tags[:, :-1], ((0, 0), (1, 0)))
        weights = np.exp(
            tags @ unary_scores[start:stop] + coupling * pair_indicators.sum(axis=1)
        )
        assert unary_marginals[start:stop] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert pairwise_marginals[start:stop] == pytest.approx(
            weights @ pair_indicators / weights.sum()
        )


def test_marginals_are_numerically_stable_on_long_sequence_with_extreme_scores():
    unary_scores = np.random.default_rng(1).choice((-500.0, 500.0), 300_001)
    unary_marginals, _ = compute_marginals(
        unary_scores, np.array([0, len(unary_scores)]), 4.0
    )
    assert np.allclose(unary_marginals, unary_scores > 0, atol=1e-6)


def test_detects_toxic_documents_and_spans_in_held_out_data(spark):
    rng, texts = random.Random(7), []
    for index in range(600):
        words = random_words(rng, rng.randint(5, 200))
        for _ in range(0 if index % 5 else 2 + len(words) // 50):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    texts += [" ".join(random_words(rng, 60_000)), *EDGE_CASE_TEXTS]
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity(
        docs,
        make_df(
            spark, LABELS_SCHEMA, [(index, int(index % 5 == 0)) for index in range(400)]
        ),
    )

    scored = with_toxicity(docs.filter("doc_id >= 400"), model)
    assert scored.columns == [*docs.columns, "toxicity"]
    for doc_id, text, score, _, spans in scored.select(
        "doc_id", "text", "toxicity.*"
    ).collect():
        assert 0 <= score <= 1 and (score >= 0.3) == (doc_id < 600 and doc_id % 5 == 0)
        tagged_words = [
            word for span in spans for word in text[span.start : span.stop].split()
        ]
        assert tagged_words == [
            word for word in (text or "").split() if word in INSULTS
        ]


@pytest.mark.parametrize(
    "labels",
    [[], [(3, 0), (4, None), (None, 1)], [(3, 1)]],
    ids=["none", "clean", "toxic"],
)
def test_model_with_insufficient_labels_tags_no_spans(spark, labels):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "one")])
    model = fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
    rows = with_toxicity(docs, model).select("toxicity.*").collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score < 0.3 and not row.spans for row in rows
    )
    assert with_toxicity(docs.limit(0), model).collect() == []


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs = documents(
        spark, [(index % 50, "x" * 10) for index in range(100)] + [(50, "y" * 999)]
    )
    labels = spark.range(200).select(
        (col("id") % 100).alias("doc_id"), lit(1).alias("toxic")
    )
    row_limited = collect_labelled_sample(
        docs, labels, "toxic", SampleLimit(rows=20, text_bytes=900)
    )
    byte_limited = collect_labelled_sample(
        docs.repartition(5), labels, "toxic", SampleLimit(rows=20, text_bytes=95)
    )
    assert len(set(row_limited["doc_id"].to_pylist())) == len(row_limited) == 20
    assert byte_limited.to_pylist() == row_limited.to_pylist()[:9]
