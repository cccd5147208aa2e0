"""Classify the tone of text, with a model trained here or a pretrained one."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    split,
    when,
)

from ledgerloom.functions.text import letter_tokens
from ledgerloom.sources.store import VersionedOutput

TONES = ["positive", "negative", "neutral"]
PROBABILITY_COLUMNS = [f"p_{tone}" for tone in TONES]

Predict = Callable[[Sequence[str]], np.ndarray]


class ToneModel(Protocol):
    def score(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add the three ``PROBABILITY_COLUMNS``. They are null where the text is null or cannot be scored."""


def _probability_columns(probabilities: Column) -> list[Column]:
    return [
        get(probabilities, index).alias(name)
        for index, name in enumerate(PROBABILITY_COLUMNS)
    ]


@dataclass(frozen=True)
class TrainedToneModel:
    """Naive Bayes classifier on hashed term frequencies, trained in a single pass.

    Feature hashing makes the model size independent of the vocabulary. Vectors are L2-normalised so that long
    chunks are scored on the same scale as the short training passages.
    """

    classifier: NaiveBayesModel

    @classmethod
    def fit(
        cls,
        passages: DataFrame,
        text_column: str,
        tone_column: str,
        n_features: int = 2**14,
        smoothing: float = 0.01,
    ) -> "TrainedToneModel":
        # Add an empty passage per tone so the model has all three classes even if the training data lacks one.
        placeholders = passages.sparkSession.range(1, numPartitions=1).select(
            lit(""), explode(lit(TONES))
        )
        label = array_position(lit(TONES), col(tone_column)) - 1
        train_df = (
            passages.select(text_column, tone_column)
            .union(placeholders)
            .withColumn("label", label)
        )
        return cls(
            NaiveBayes(smoothing=smoothing).fit(
                _vectorise_text(train_df, text_column, n_features)
            )
        )

    def score(self, df: DataFrame, text_column: str) -> DataFrame:
        scored = self.classifier.transform(
            _vectorise_text(df, text_column, self.classifier.numFeatures)
        )
        probabilities = when(isnotnull(text_column), vector_to_array("probability"))
        return scored.withColumn("_tones", probabilities).select(
            *df.columns, *_probability_columns(col("_tones"))
        )

    def save(self, output: VersionedOutput) -> None:
        previous_commit = output.last_commit()
        folder = output.new_name()
        self.classifier.save(f"{output.path}/{folder}")
        output.commit(previous_commit, folder=folder)

    @classmethod
    def load(cls, output: VersionedOutput) -> "TrainedToneModel":
        return cls(NaiveBayesModel.load(f"{output.path}/{output.current()['folder']}"))


def _vectorise_text(df: DataFrame, text_column: str, n_features: int) -> DataFrame:
    tokenised = df.withColumn("_words", letter_tokens(coalesce(text_column, lit(""))))
    term_counts = HashingTF(
        inputCol="_words", outputCol="_counts", numFeatures=n_features
    ).transform(tokenised)
    return Normalizer(inputCol="_counts", outputCol="features").transform(term_counts)


@dataclass(frozen=True)
class PretrainedToneModel:
    """Batch inference with any Python model.

    ``load`` runs once per task and returns a function that maps texts to a probability matrix of shape
    ``(len(texts), len(TONES))``. A load failure fails the job. If inference fails on a batch, its texts are
    retried individually, and only those that fail again get null scores.
    """

    load: Callable[[], Predict]
    batch_size: int = 32

    def score(self, df: DataFrame, text_column: str) -> DataFrame:
        load = self.load
        batch_size = self.batch_size
        n_tones = len(TONES)

        def predict_with_retry(
            predict: Predict, texts: list[str]
        ) -> list[np.ndarray | None]:
            try:
                scores = np.asarray(predict(texts), dtype="float64").reshape(
                    len(texts), n_tones
                )
            except Exception as error:
                if len(texts) > 1:
                    return [predict_with_retry(predict, [text])[0] for text in texts]
                logging.getLogger("ledgerloom").warning(
                    "the tone model failed on a text: %r", error
                )
                return [None]
            return [row if np.isfinite(row).all() else None for row in scores]

        @arrow_udf("array<double>")
        def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict = load()
            for batch in batches:
                # Deduplicate so each text is scored once, and sort by length to minimise padding.
                texts = sorted(batch.drop_null().unique().to_pylist(), key=len)
                groups = (
                    texts[start : start + batch_size]
                    for start in range(0, len(texts), batch_size)
                )
                scores = {
                    text: score
                    for group in groups
                    for text, score in zip(group, predict_with_retry(predict, group))
                }
                yield pa.array(
                    [scores.get(text) for text in batch.to_pylist()],
                    pa.list_(pa.float64()),
                )

        return df.withColumn("_tones", infer(text_column)).select(
            *df.columns, *_probability_columns(col("_tones"))
        )


def chunk_documents(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    chunk_size: int = 400,
    min_length: int = 51,
) -> DataFrame:
    """Split whitespace-normalised text into chunks of ``chunk_size`` words: ``chunk_no``, ``n_words`` and ``chunk``.

    Chunks shorter than ``min_length`` code points are set to null rather than dropped, so every document keeps a row.
    """
    tokenised = documents.select(id_column, split(text_column, " ").alias("words"))
    chunks = tokenised.selectExpr(
        "*", f"posexplode(sequence(1, size(words), {chunk_size})) AS (index, start)"
    ).selectExpr(
        f"`{id_column}`",
        "index + 1 AS chunk_no",
        f"least({chunk_size}, size(words) - start + 1) AS n_words",
        f"array_join(slice(words, start, {chunk_size}), ' ') AS chunk",
    )
    return chunks.withColumn(
        "chunk", expr(f"if(length(chunk) >= {min_length}, chunk, NULL)")
    )


def score_document_tones(
    documents: DataFrame, model: ToneModel, id_column: str, text_column: str
) -> DataFrame:
    """Average the scored chunks' probabilities per document (4 decimals), with ``n_chunks`` and ``n_failed_chunks``."""
    scored = model.score(chunk_documents(documents, id_column, text_column), "chunk")
    return scored.groupBy(id_column).agg(
        count("chunk").alias("n_chunks"),
        *(expr(f"round(avg({name}), 4) AS {name}") for name in PROBABILITY_COLUMNS),
        (count("chunk") - count(PROBABILITY_COLUMNS[0])).alias("n_failed_chunks"),
    )
