"""A factorisation machine (Rendle, 2010) that scores quality from hashed words, text structure and metadata.

Each feature has a weight and a latent vector, and pairwise interactions are dot products of those vectors. The sum
over all pairs is half the difference between the squared sum and the sum of squares, so scoring is linear in the
number of features. Training uses a bounded sample; scoring runs on the executors with a fixed-size broadcast model.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, expr, lit

from ledgerloom.llm.chain import sigmoid
from ledgerloom.llm.tasks import batch_slices, make_arrow_udf
from ledgerloom.llm.text_statistics import MEASURES, count_structure, measure_matrix
from ledgerloom.llm.training import SampleLimit, collect_labelled_sample
from ledgerloom.llm.words import TokenizedTexts, hash_strings, to_text_array

WORD_BITS = 16
METADATA_FEATURES = 2**12
MEASURE_OFFSET = 2**WORD_BITS + METADATA_FEATURES
N_FEATURES = MEASURE_OFFSET + len(MEASURES)
MAX_DEVIATIONS = 6

MINIBATCH_BYTES = 2**17
MIN_STEPS = 150
EPOCHS = 3
WEIGHT_RATE, VECTOR_RATE, DECAY = 0.3, 0.02, 0.01


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of ``n_rows`` rows in coordinate (COO) format: ``values`` at (``rows``, ``features``)."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray, power: int = 1) -> np.ndarray:
        """Multiply the matrix, raised element-wise to ``power``, by a ``vector`` with one entry per feature."""
        return np.bincount(
            self.rows, vector[self.features] * self.values**power, self.n_rows
        )


class DocumentFeatures:
    """Input features for a batch of documents, before the structure measures are standardised."""

    def __init__(self, texts: pa.Array, metadata: pa.Array):
        words = TokenizedTexts(texts)
        self.measures = np.log1p(measure_matrix(count_structure(words)))
        word_buckets = (
            hash_strings(pc.utf8_lower(words.vocabulary)) >> (64 - WORD_BITS)
        ).astype(np.int64)
        meta_buckets = 2**WORD_BITS + (
            hash_strings(pc.list_flatten(metadata)) % METADATA_FEATURES
        ).astype(np.int64)
        meta_rows = np.repeat(
            np.arange(len(metadata)), pc.list_value_length(metadata).to_numpy()
        )
        coords = np.concatenate(
            (
                words.text_numbers << 32 | word_buckets[words.codes],
                meta_rows << 32 | meta_buckets,
            )
        )
        coords, counts = np.unique(coords, return_counts=True)
        self._rows = (coords >> 32).astype(np.int32)
        self._features = coords.astype(np.int32)
        # Normalise each text's word features to unit L2 norm, regardless of text length.
        totals = np.where(
            self._features < 2**WORD_BITS, words.counts[self._rows], counts
        )
        self._values = np.sqrt(counts / totals, dtype=np.float32)

    def sparse(self, mean: np.ndarray, std: np.ndarray) -> SparseRows:
        z_scores = np.clip(
            (self.measures - mean) / std, -MAX_DEVIATIONS, MAX_DEVIATIONS
        )
        rows, measure_indices = np.indices(z_scores.shape).reshape(2, -1)
        return SparseRows(
            len(z_scores),
            np.concatenate((self._rows, rows)),
            np.concatenate((self._features, MEASURE_OFFSET + measure_indices)),
            np.concatenate((self._values, z_scores.ravel())),
        )


class FactorisationMachine:
    def __init__(self, n_features: int, rank: int, seed: int = 0):
        self.bias = 0.0
        self.weights = np.zeros(n_features)
        self.vectors = np.random.default_rng(seed).normal(0, 0.01, (rank, n_features))

    def log_odds(self, x: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds of label 1 and the per-factor sums needed to compute the gradient."""
        sums = np.array([x.times(factor) for factor in self.vectors])
        squares = x.times(np.einsum("ij,ij->j", self.vectors, self.vectors), power=2)
        return (
            self.bias + x.times(self.weights) + ((sums**2).sum(axis=0) - squares) / 2,
            sums,
        )

    def fit(self, batches: Sequence[tuple[SparseRows, np.ndarray]], steps: int) -> None:
        """Minimise the logistic loss with AdaGrad, taking one step per minibatch of rows and their 0/1 labels."""
        bias_accum = 1.0
        weight_accum = np.ones_like(self.weights)
        vector_accum = np.ones_like(self.vectors)
        for x, labels in islice(cycle(batches), steps):
            log_odds, sums = self.log_odds(x)
            errors = labels - sigmoid(log_odds)
            bias_accum += errors.sum() ** 2
            self.bias += WEIGHT_RATE * errors.sum() / np.sqrt(bias_accum)

            codes, active_features = pd.factorize(x.features)
            grad_terms = errors[x.rows] * x.values
            _adagrad_step(
                self.weights,
                weight_accum,
                active_features,
                np.bincount(codes, grad_terms),
                WEIGHT_RATE,
            )
            self_interaction = np.bincount(codes, grad_terms * x.values)
            for factor, factor_accum, factor_sum in zip(
                self.vectors, vector_accum, sums
            ):
                grad = (
                    np.bincount(codes, grad_terms * factor_sum[x.rows])
                    - self_interaction * factor[active_features]
                )
                _adagrad_step(factor, factor_accum, active_features, grad, VECTOR_RATE)


def _adagrad_step(
    params: np.ndarray,
    accum: np.ndarray,
    indices: np.ndarray,
    grad: np.ndarray,
    lr: float,
) -> None:
    grad = grad - DECAY * params[indices]
    accum[indices] += grad**2
    params[indices] += lr * grad / np.sqrt(accum[indices])


@dataclass(frozen=True)
class QualityModel:
    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def score(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        log_odds, _ = self.machine.log_odds(
            DocumentFeatures(texts, metadata).sparse(self.centre, self.spread)
        )
        return pa.array(sigmoid(log_odds))


def _metadata_features(metadata: Sequence[str]) -> Column:
    features = [
        concat_ws("=", lit(expression), expr(expression).cast("string"))
        for expression in metadata
    ]
    return array(*features).cast("array<string>")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    limit: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Fit a model on a sample of labelled documents bounded by ``limit``. If there are none, scores are about 0.5.

    ``metadata`` lists SQL expressions over ``docs`` whose values, including null, are used as categorical features.
    """
    sample = collect_labelled_sample(
        docs, labels, label, limit, _metadata_features(metadata).alias("facts")
    )
    texts = to_text_array(sample["text"])
    meta = sample["facts"].combine_chunks()
    targets = sample["label"].to_numpy()
    batches = [
        (DocumentFeatures(texts[rows], meta[rows]), targets[rows])
        for rows in batch_slices(texts, MINIBATCH_BYTES)
    ]
    measures = (
        np.concatenate([x.measures for x, _ in batches])
        if len(sample)
        else np.zeros((1, len(MEASURES)))
    )
    mean = measures.mean(axis=0)
    std = np.maximum(measures.std(axis=0), 0.05)

    machine = FactorisationMachine(N_FEATURES, rank)
    machine.fit(
        [(x.sparse(mean, std), y) for x, y in batches],
        max(MIN_STEPS, EPOCHS * len(batches)),
    )
    return QualityModel(machine, mean, std, tuple(metadata))


def with_quality_score(
    docs: DataFrame, model: QualityModel, name: str = "quality_score"
) -> DataFrame:
    """Add the column ``name`` with the predicted probability of label 1.

    Null text is scored as empty. All rows and columns are preserved, except that an existing ``name`` column is
    replaced. Duplicate rows get the same score, and empty input produces empty output. Each text is scored whole and
    must fit in a single task.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = make_arrow_udf(
        docs.sparkSession,
        lambda texts, meta: broadcast_model.value.score(texts, meta),
        "double",
    )
    return docs.withColumn(name, score("text", _metadata_features(model.metadata)))
