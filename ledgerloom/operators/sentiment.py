"""Lexicon-based sentiment scoring, implemented as a join between tokens and a valence table.

``documents`` has an id, whitespace-normalised text and any number of small columns, which are passed through so that
callers do not need to join them back. ``lexicon`` has one ``valence`` per lower-case ``token``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from ledgerloom.functions.text import letter_tokens, split_sentences
from ledgerloom.operators.joins import join_lookup
from ledgerloom.sources.workspace import size_in_bytes

# Parameters of the rule-based VADER model (Hutto and Gilbert, 2014). Intensifiers boost the next word, negators
# flip the next three, alpha normalises the valence sum, and polarities within the band count as neutral.
INTENSIFIERS = ["very", "highly", "extremely"]
INTENSIFIER_BOOST = 0.293
NEGATORS = ["not", "no", "never", "without"]
NEGATION_WINDOW = 3
NEGATION_FACTOR = -0.74
NORMALISATION_ALPHA = 15
NEUTRAL_BAND = 0.05

# Polarities are rounded to four decimal places.
POLARITY_SCALE = 10_000


def score_sentences(
    documents: DataFrame, lexicon: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row per sentence with ``sentence_no``, ``sentence`` and a ``polarity`` between -1 and 1.

    A text with no sufficiently long sentence is treated as one sentence. Token context comes from the sentence's
    token array, so no window is needed, and only tokens needed for scoring are shuffled.
    """
    passthrough_columns = [name for name in documents.columns if name != text_column]
    # Apply the fallback before exploding to avoid copying the full text to every sentence row.
    sentence_array = transform(
        F.array(split_sentences(text_column)),
        lambda array: when(size(array) > 0, array),
    )[0]
    sentences = documents.select(
        *passthrough_columns,
        posexplode(coalesce(sentence_array, F.array(text_column))).alias(
            "_index", "sentence"
        ),
    )
    sentences = sentences.select(
        *passthrough_columns, expr("_index + 1 AS sentence_no"), "sentence"
    )
    previous_tokens = [
        expr(f"get(_tokens, _position - {offset})")
        for offset in range(1, NEGATION_WINDOW + 1)
    ]
    tokens = (
        sentences.withColumn("_tokens", letter_tokens("sentence"))
        .select("*", posexplode_outer("_tokens").alias("_position", "token"))
        .select(
            *passthrough_columns,
            "sentence_no",
            "token",
            expr("if(_position > 0, NULL, sentence) AS sentence"),
            when(previous_tokens[0].isin(INTENSIFIERS), INTENSIFIER_BOOST)
            .otherwise(0.0)
            .alias("_step"),
            coalesce(
                *(
                    when(word.isin(NEGATORS), NEGATION_FACTOR)
                    for word in previous_tokens
                ),
                lit(1.0),
            ).alias("_factor"),
        )
    )
    # The first token's row holds the sentence text, which also preserves sentences with no lexicon match.
    scored_tokens = join_lookup(
        tokens, lexicon, ["token"], size_in_bytes(lexicon)
    ).filter("valence IS NOT NULL OR sentence IS NOT NULL")
    total = "coalesce(sum((valence + signum(valence) * _step) * _factor), 0)"
    polarity = f"rint({total} / sqrt({total} * {total} + {NORMALISATION_ALPHA}) * {POLARITY_SCALE}) / {POLARITY_SCALE} + 0D"
    return (
        scored_tokens.repartition(id_column)
        .groupBy(*passthrough_columns, "sentence_no")
        .agg(F.max("sentence").alias("sentence"), expr(polarity).alias("polarity"))
    )


def aggregate_document_sentiment(
    documents: DataFrame, lexicon: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Aggregate sentence polarities per document, reusing the shuffle from sentence scoring.

    The mean and standard deviation use fixed-point values, so opposite polarities cancel to exactly 0 and identical
    texts get identical results.
    """
    fixed_point = f"rint(polarity * {POLARITY_SCALE})"
    std_numerator = f"sqrt(abs(count(1) * sum({fixed_point} * {fixed_point}) - sum({fixed_point}) * sum({fixed_point})))"
    return (
        score_sentences(documents, lexicon, id_column, text_column)
        .groupBy(*(name for name in documents.columns if name != text_column))
        .agg(
            expr("count(1) AS n_sentences"),
            expr(
                f"sum({fixed_point}) / (count(1) * {POLARITY_SCALE}) AS sentiment_mean"
            ),
            expr(f"{std_numerator} / (count(1) * {POLARITY_SCALE}) AS sentiment_std"),
            expr("min(polarity) AS sentiment_min"),
            expr("max(polarity) AS sentiment_max"),
            expr(f"avg(int(polarity > {NEUTRAL_BAND}D)) AS share_positive"),
            expr(f"avg(int(polarity < -{NEUTRAL_BAND}D)) AS share_negative"),
        )
    )
