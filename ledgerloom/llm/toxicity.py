"""Tag toxic spans with a linear-chain conditional random field (CRF) and score documents from the tag marginals.

The CRF is trained on labelled tokens. When only document labels are available, ``label_tokens`` derives token labels
from the words and stems that predict them. Training runs in a single task on a bounded sample; scoring runs on all
executors over full texts, using a fixed-size broadcast model.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.chain import compute_marginals, sigmoid
from ledgerloom.llm.jaccard_join import shingle_sets
from ledgerloom.llm.tasks import arrow_schema, batch_slices, make_arrow_udf
from ledgerloom.llm.training import SampleLimit, sample_labelled_rows, fit_on_executor
from ledgerloom.llm.words import (
    TokenizedTexts,
    hash_strings,
    hash_integers,
    to_text_array,
    segment_sums,
)

N_FEATURES = 2**21
NO_FEATURE = 0
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
EDGE_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"

CUE_PURITY = 0.75
MIN_EXPLAINED = 3
SKETCH_SIZE = 8
MINIBATCH_BYTES = 2**18
MIN_STEPS = 60
EPOCHS = 3

RESULT_SCHEMA = "score double, toxic_words double, spans array<struct<start: int, stop: int, probability: double>>"


class Tokens:
    """A batch of tokenized texts with hashed features for each distinct word: the word itself and its stems."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(texts)
        normalized = pc.utf8_lower(
            pc.utf8_trim(self.words.vocabulary, EDGE_PUNCTUATION)
        ).dictionary_encode()
        self.codes = normalized.indices.to_numpy()[self.words.codes]
        lengths = pc.utf8_length(normalized.dictionary).to_numpy()
        self.features = np.full(
            (1 + len(STEM_LENGTHS), len(lengths)), NO_FEATURE, np.int32
        )
        self.features[0] = 1 + hash_integers(hash_strings(normalized.dictionary)) % (
            N_FEATURES - 1
        )
        for row, length in zip(self.features[1:], STEM_LENGTHS):
            stems = pc.utf8_slice_codeunits(
                normalized.dictionary.filter(lengths > length), 0, length
            )
            row[lengths > length] = 1 + hash_strings(stems) % (N_FEATURES - 1)

    def feature_counts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's feature ids and the number of distinct words with each feature."""
        for codes in np.split(self.codes, self.words.offsets[1:-1]):
            yield np.unique(self.features[:, pd.unique(codes)], return_counts=True)


@dataclass
class ToxicityModel:
    """CRF weights and the logistic ``calibration`` coefficients that map its marginals to a document score."""

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(N_FEATURES, np.float32)
    )
    bias: float = -6.0
    coupling: float = 0.0
    calibration: np.ndarray = field(default_factory=lambda: np.array([-3.0, 4.0, 0.0]))

    def tag(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probabilities that each token is toxic, and that both it and the previous token are."""
        emission_scores = self.bias + self.weights[tokens.features].sum(
            axis=0, dtype=float
        )
        return compute_marginals(
            emission_scores[tokens.codes], tokens.words.offsets, self.coupling
        )

    def assess(self, texts: pa.Array, schema: pa.Schema) -> pa.StructArray:
        tokens = Tokens(texts)
        marginals, _ = self.tag(tokens)
        scores = sigmoid(
            _calibration_features(marginals, tokens.words) @ self.calibration
        )
        # Round off floating-point noise, which depends on a text's position in the batch.
        columns = [
            scores.round(9),
            segment_sums(marginals, tokens.words.offsets).round(9),
            _find_toxic_spans(marginals, tokens.words),
        ]
        return pa.record_batch(columns, schema=schema).to_struct_array()


def _calibration_features(marginals: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Return an intercept and the log-scaled soft count and density of toxic words for each text.

    Marginals are squared so that many small probabilities do not inflate the score of a long text.
    """
    soft_counts = segment_sums(marginals**2, words.offsets)
    return np.column_stack(
        (
            np.ones(len(soft_counts)),
            np.log1p(soft_counts),
            np.log1p(100 * soft_counts / (words.counts + 100)),
        )
    )


def _find_toxic_spans(
    marginals: np.ndarray, words: TokenizedTexts
) -> list[list[tuple]]:
    """Return each text's runs of words with toxicity probability above 0.5, as character offsets and peak probability."""
    spans: list[list[tuple]] = [[] for _ in words.counts]
    toxic_indices = np.flatnonzero(marginals > 0.5)
    text_indices = words.text_numbers[toxic_indices]
    run_starts = np.flatnonzero(np.diff(toxic_indices + text_indices, prepend=-2) > 1)
    starts, stops = words.byte_spans()
    for run_start, run_stop in zip(run_starts, [*run_starts[1:], len(toxic_indices)]):
        text_spans = spans[text_indices[run_start]]
        if not text_spans:
            data = np.frombuffer(
                words.texts[text_indices[run_start]].as_buffer(), np.uint8
            )
            character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        start, stop = character_starts.searchsorted(
            (starts[toxic_indices[run_start]], stops[toxic_indices[run_stop - 1]])
        )
        text_spans.append(
            (start, stop, round(marginals[toxic_indices[run_start:run_stop]].max(), 9))
        )
    return spans


def fit_tagger(examples: Sequence[tuple[Tokens, np.ndarray]]) -> ToxicityModel:
    """Fit the CRF by maximum likelihood, using AdaGrad on minibatches of tokens and their binary tags."""
    model = ToxicityModel()
    grad_sq_sums = np.ones(N_FEATURES, np.float32)
    shared_grad_sq_sums = np.ones(2)
    for tokens, tags in islice(cycle(examples), max(MIN_STEPS, EPOCHS * len(examples))):
        marginals, pair_marginals = model.tag(tokens)
        word_residuals = np.bincount(
            tokens.codes, tags - marginals, tokens.features.shape[1]
        )
        feature_codes, active_features = pd.factorize(tokens.features.ravel())
        gradient = np.bincount(
            feature_codes, np.tile(word_residuals, len(tokens.features))
        )
        grad_sq_sums[active_features] += gradient**2
        model.weights[active_features] += gradient / np.sqrt(
            grad_sq_sums[active_features]
        )
        model.weights[NO_FEATURE] = 0

        toxic_indices = np.flatnonzero(tags)
        n_pairs = np.count_nonzero(
            np.diff(toxic_indices + tokens.words.text_numbers[toxic_indices]) == 1
        )
        gradient = np.array([word_residuals.sum(), n_pairs - pair_marginals.sum()])
        shared_grad_sq_sums += gradient**2
        model.bias, model.coupling = (
            model.bias,
            model.coupling,
        ) + 0.2 * gradient / np.sqrt(shared_grad_sq_sums)
    return model


def _select_cue_features(batches: Sequence[tuple[Tokens, np.ndarray]]) -> np.ndarray:
    """Return a boolean mask of the cue features, which indicate toxic words.

    A cue must occur in several toxic documents and rarely in clean ones. Its association with the toxic label must
    also be statistically significant, or it must give the best coverage of several toxic documents with no other cue.
    """
    clean_counts, toxic_counts, support = np.zeros((3, N_FEATURES), np.int32)
    toxic_doc_features = []
    for tokens, labels in batches:
        for (features, counts), is_toxic in zip(tokens.feature_counts(), labels):
            (toxic_counts if is_toxic else clean_counts)[features] += counts
            if is_toxic:
                support[features] += 1
                toxic_doc_features.append(features)
    support[NO_FEATURE] = 0
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    candidates = np.flatnonzero(
        (support >= 2) & (toxic_counts >= CUE_PURITY * (toxic_counts + clean_counts))
    )
    n_toxic = toxic_counts[candidates]
    n_clean = clean_counts[candidates]
    purity = (n_toxic + 1e-9) / (n_toxic + n_clean + 2e-9)
    log_likelihood_ratio = n_toxic * np.log(purity / base_rate) + n_clean * np.log(
        (1 - purity) / (1 - base_rate)
    )
    is_selected = (purity > base_rate) & (
        log_likelihood_ratio > math.log(1 + np.count_nonzero(support))
    )

    candidate_index = pd.Index(candidates)
    uncovered = [
        indices[indices >= 0]
        for indices in map(candidate_index.get_indexer, toxic_doc_features)
    ]
    while uncovered := [
        indices
        for indices in uncovered
        if len(indices) and not is_selected[indices].any()
    ]:
        gain = (
            np.bincount(np.concatenate(uncovered), minlength=len(candidates)) - n_clean
        )
        if gain.max() < MIN_EXPLAINED:
            break
        is_selected |= gain == gain.max()
    is_cue = np.zeros(N_FEATURES, bool)
    is_cue[candidates[is_selected]] = True
    return is_cue


def label_tokens(
    batches: Sequence[tuple[Tokens, np.ndarray]],
) -> list[tuple[Tokens, np.ndarray]]:
    """Derive token labels from document labels: a token is positive if it has a cue feature and its text is toxic."""
    is_cue = _select_cue_features(batches)
    return [
        (
            tokens,
            is_cue[tokens.features].any(axis=0)[tokens.codes]
            & np.repeat(labels, tokens.words.counts),
        )
        for tokens, labels in batches
    ]


def _near_dedup_mask(texts: pa.Array, seen_hashes: set[int]) -> np.ndarray:
    """Return a mask of the texts whose smallest shingle hashes are mostly unseen, updating ``seen_hashes`` in place.

    Near-duplicates would otherwise make any rare word look like a cue.
    """
    hashes, offsets = shingle_sets(texts, 5)
    is_first = np.ones(len(texts), bool)
    for i in range(len(texts)):
        sketch = set(hashes[offsets[i] : offsets[i + 1]][:SKETCH_SIZE].tolist())
        is_first[i] = 2 * len(sketch & seen_hashes) < max(len(sketch), 1)
        seen_hashes |= sketch
    return is_first


def _calibrate(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps and an L2 penalty that shrinks it towards ``prior``."""
    weights = prior
    for _ in range(50):
        scores = sigmoid(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (labels - scores) - (weights - prior)
        )
        weights = weights + step / max(1, np.abs(step).max())
    return weights


def fit_to_sample(sample: pa.Table) -> ToxicityModel:
    """Fit and calibrate the CRF on a table with ``text`` and boolean ``label`` columns."""
    texts = to_text_array(sample["text"])
    labels = sample["label"].to_numpy()
    seen_hashes: set[int] = set()
    batches = []
    for batch_slice in batch_slices(texts, MINIBATCH_BYTES):
        keep_mask = _near_dedup_mask(texts[batch_slice], seen_hashes)
        batches.append(
            (
                Tokens(texts[batch_slice].filter(keep_mask)),
                labels[batch_slice][keep_mask],
            )
        )
    model = fit_tagger(label_tokens(batches))
    features = np.concatenate(
        [
            _calibration_features(model.tag(tokens)[0], tokens.words)
            for tokens, _ in batches
        ]
    )
    model.calibration = _calibrate(
        features, np.concatenate([labels for _, labels in batches]), model.calibration
    )
    return model


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    limit: SampleLimit = SampleLimit(),
) -> ToxicityModel:
    """Fit a model on a sample of labelled documents bounded by ``limit``. With no toxic examples, it tags nothing."""
    return fit_on_executor(
        sample_labelled_rows(docs, labels, label_col, limit), fit_to_sample
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a struct column with a ``score`` from 0 to 1, the expected number of ``toxic_words`` and the toxic ``spans``.

    Each span has 0-based ``start`` and ``stop`` character offsets and the maximum ``probability`` of its words. Only
    ``text`` is read, and null is scored as empty text. All rows and columns are preserved, except that an existing
    ``output_col`` is overwritten. Duplicate rows get the same result, and empty input returns no rows. Each text is
    tagged in a single task, regardless of its length.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = arrow_schema(RESULT_SCHEMA)
    score_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.assess(texts, schema),
        RESULT_SCHEMA,
    )
    return docs.withColumn(output_col, score_udf("text"))
