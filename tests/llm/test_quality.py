"""Quality filtering tests. The low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from ledgerloom.llm import quality_rules
from ledgerloom.llm.quality_model import (
    FactorisationMachine,
    SparseRows,
    fit_quality_model,
    with_quality_score,
)
from ledgerloom.llm.quality_rules import (
    Condition,
    DecisionList,
    fit_quality_rules,
    learn_rules,
    with_quality_verdict,
)
from ledgerloom.llm.text_statistics import MEASURES, count_structure
from ledgerloom.llm.words import TokenizedTexts
from tests.building import column, make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words, words_of

LABELS_SCHEMA = "doc_id long, quality int"


def counted_one_by_one(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:pos] for pos, line in enumerate(lines)),
        "n_repeat_words": len(
            {
                pos + offset
                for pos, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
        "n_distinct_words": len(set(words)),
        "n_echo_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
    }


FRAGMENT_STRATEGY = st.sampled_from(
    ["a ", "a a a a ", "b\n", "\n", "\r", "é😀", "#<|", " ", "\x1c"]
)


@given(
    st.lists(
        st.none() | st.lists(FRAGMENT_STRATEGY, max_size=30).map("".join), max_size=5
    )
)
@settings(deadline=None, max_examples=200)
def test_structure_counts_match_reference(texts):
    counts = count_structure(TokenizedTexts(pa.array(texts, pa.string())))
    for i, expected in enumerate(map(counted_one_by_one, texts)):
        assert {name: counts[name][i] for name in expected} == expected


@pytest.fixture(scope="module")
def graded(spark):
    """Return 600 documents, with every fourth one low quality, and labels for the first 400."""
    rng, texts = random.Random(8), []
    corruptions = (
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(sorted(words[:9] * 5)),
    )
    for doc_id in range(600):
        texts.append(
            (" ".join if doc_id % 4 else rng.choice(corruptions))(
                random_words(rng, rng.randint(25, 200))
            )
        )
    return documents(spark, enumerate(texts)), make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(400)]
    )


def test_learned_rules_classify_held_out_documents(graded):
    docs, labels = graded
    rules = fit_quality_rules(docs, labels)
    assert 1 <= len(rules.rules) <= 4
    verdicts_df = with_quality_verdict(docs.filter("doc_id >= 400"), rules)
    assert verdicts_df.columns == [*docs.columns, "verdict"]
    assert all(
        row.verdict.kept == (row.doc_id % 4 > 0) for row in verdicts_df.collect()
    )


def test_rule_learning_finds_conjunction_and_prunes_label_noise():
    rng = np.random.default_rng(2)
    features = rng.random((6000, len(MEASURES)))
    is_low_quality = (features[:, 1] > 0.6) & (features[:, 2] <= 0.5) | (
        features[:, 5] > 0.9
    )
    rules = learn_rules(
        features[:4000], is_low_quality[:4000] ^ (rng.random(4000) < 0.03)
    ).rules
    rejected = np.any(
        [
            np.all([condition.holds(features[4000:]) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (rejected == is_low_quality[4000:]).mean() > 0.98
    assert sum(map(len, rules)) <= 10


def test_first_matching_rule_applies_and_base_limits_take_precedence(spark):
    rules = DecisionList(
        ((Condition("n_words", ">", 59.5),), (Condition("n_words", ">", 52.5),))
    )
    vocab = [f"w{i}" for i in range(100_000)]
    texts = [
        vocab[:19],
        vocab[:20],
        vocab[:8] + vocab[:45],
        vocab[:9] + vocab[:51],
        vocab,
    ]
    docs = documents(spark, [*enumerate(map(" ".join, texts)), (5, None), (5, None)])
    verdicts = [
        (v.base_failed, v.rule, v.kept)
        for v in column(with_quality_verdict(docs, rules), "verdict", "doc_id")
    ]
    too_short = (True, None, False)
    too_long = (False, "n_words > 59.5", False)
    accepted = (False, None, True)
    repetitive = (True, "n_words > 52.5", False)
    assert verdicts == [
        too_short,
        accepted,
        repetitive,
        too_long,
        too_long,
        too_short,
        too_short,
    ]


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(3)
    model = FactorisationMachine(6, rank=3)
    x = rng.normal(size=(4, 6)) * (rng.random((4, 6)) < 0.7)
    model.bias, model.weights, model.vectors = (
        0.5,
        rng.normal(size=6),
        rng.normal(size=(3, 6)),
    )
    interactions = sum(
        model.vectors[:, i] @ model.vectors[:, j] * x[:, i] * x[:, j]
        for i, j in combinations(range(6), 2)
    )
    log_odds, _ = model.log_odds(SparseRows(4, *x.nonzero(), x[x.nonzero()]))
    assert log_odds == pytest.approx(0.5 + x @ model.weights + interactions)


def test_factorisation_machine_learns_xor():
    xor_features = SparseRows(
        4, np.repeat(np.arange(4), 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    model = FactorisationMachine(4, rank=4)
    labels = np.array([0, 1, 1, 0])
    model.fit([(xor_features, labels)], steps=2000)
    assert (model.log_odds(xor_features)[0] * (2 * labels - 1) > 1).all()


def test_quality_model_classifies_held_out_documents(graded):
    docs, labels = graded
    scored_df = with_quality_score(
        docs.filter("doc_id >= 400"), fit_quality_model(docs, labels)
    )
    assert all(
        (row.quality_score >= 0.5) == (row.doc_id % 4 > 0)
        for row in scored_df.collect()
    )


def test_quality_model_learns_from_metadata_features(spark):
    docs = documents(spark, [(doc_id, "the same text") for doc_id in range(60)])
    docs = docs.withColumn("site", when(col("doc_id") % 2 == 1, "curated"))
    model = fit_quality_model(
        docs,
        make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(40)]),
        metadata=["site"],
    )
    assert all(
        (row.quality_score >= 0.5) == row.doc_id % 2
        for row in with_quality_score(docs, model).collect()
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (0, 1), (3, 1), (4, None), (None, 0)]], ids=["none", "odd"]
)
def test_handles_edge_case_rows_and_missing_labels(spark, labels):
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "one"), (99, "long " * 200_000)],
    )
    labels = make_df(spark, LABELS_SCHEMA, labels)
    model = fit_quality_model(docs, labels)
    rules = fit_quality_rules(docs, labels)
    scores = column(with_quality_score(docs, model), "quality_score")
    assert len(scores) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= score <= 1 for score in scores
    )
    assert rules == DecisionList()
    assert not any(
        verdict.kept for verdict in column(with_quality_verdict(docs, rules), "verdict")
    )
    assert (
        with_quality_verdict(with_quality_score(docs.limit(0), model), rules).collect()
        == []
    )


@pytest.mark.parametrize("seed", range(10))
def test_best_condition_maximises_gain(seed):
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 7, (40, len(MEASURES))).astype(float)
    is_low_quality = rng.random(40) < 0.4

    def compute_gain(condition):
        covered = is_low_quality[condition.holds(features)]
        return (
            covered.sum() * math.log(covered.mean() / is_low_quality.mean())
            if covered.any()
            else 0
        )

    candidates = [
        Condition(name, op, threshold)
        for name in MEASURES
        for op in ("<=", ">")
        for threshold in range(-1, 7)
    ]
    assert compute_gain(
        quality_rules._best_condition(features, is_low_quality)
    ) == pytest.approx(max(map(compute_gain, candidates)))
