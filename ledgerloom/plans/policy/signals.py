"""Compute keyword, sentiment and tone signals from statement text."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    transform,
)

from ledgerloom.functions.numeric import (
    label_by_threshold,
    argmax_label,
    rounded_percent,
)
from ledgerloom.functions.text import (
    count_terms,
    mentions,
    split_sentences,
    normalize_whitespace,
    strip_patterns,
    word_count,
)
from ledgerloom.operators.sentiment import aggregate_document_sentiment
from ledgerloom.operators.tone import ToneModel, score_document_tones
from ledgerloom.plans.policy.wording import Keywords, TextRules

KEYWORD_SIGNALS = ["net_hawk_score", "hawk_norm", "dove_norm", "uncertainty_count"]
TONE_SIGNALS = ["p_positive", "p_negative"]

# Positive tone is associated with tighter policy, and negative tone with looser policy.
STANCE_TO_TONE_COLUMN = {
    "Hawkish": "p_positive",
    "Dovish": "p_negative",
    "Neutral": "p_neutral",
}


def clean_statements(
    statements: DataFrame, rules: TextRules = TextRules()
) -> DataFrame:
    """Replace ``text`` with ``cleaned_text``: strip boilerplate, normalise whitespace and map null to empty text."""
    cleaned_text = normalize_whitespace(
        strip_patterns(coalesce("text", lit("")), rules.boilerplate)
    )
    return statements.withColumn("cleaned_text", cleaned_text).drop("text")


def with_mentions(cleaned: DataFrame, rules: TextRules = TextRules()) -> DataFrame:
    """Add a 0/1 flag for each type of policy announcement."""
    flags = {
        name: mentions("_lowered", patterns)
        for name, patterns in rules.mentions.items()
    }
    return (
        cleaned.withColumn("_lowered", lower("cleaned_text"))
        .withColumns(flags)
        .drop("_lowered")
    )


def with_keyword_signals(
    cleaned: DataFrame,
    keywords: Keywords,
    rules: TextRules = TextRules(),
    stance_threshold: float = 0.5,
) -> DataFrame:
    """Add keyword counts, their rates per 100 words, policy mention flags and ``stance``.

    The transformation is stateless and needs no shuffle, so it works on both batch and streaming DataFrames.
    """
    terms_by_column = {
        "hawk_count": keywords.hawkish,
        "dove_count": keywords.dovish,
        "uncertainty_count": keywords.uncertainty,
    }
    counts = {
        name: count_terms("_lowered", terms, keywords.whole_words)
        for name, terms in terms_by_column.items()
    }
    denominator = expr("greatest(word_count, 1)")
    numerators = {
        "hawk_norm": "hawk_count",
        "dove_norm": "dove_count",
        "net_hawk_score": "hawk_count - dove_count",
    }
    stance = label_by_threshold(
        col("net_hawk_score"), lit(stance_threshold), "Hawkish", "Dovish", "Neutral"
    )
    return (
        cleaned.withColumns(
            {
                "_lowered": lower("cleaned_text"),
                "word_count": word_count("cleaned_text"),
            }
        )
        .withColumns(counts)
        .drop("_lowered")
        .withColumns(
            {
                name: rounded_percent(expr(numerator), denominator, 4)
                for name, numerator in numerators.items()
            }
        )
        .transform(with_mentions, rules)
        .withColumn("stance", stance)
    )


def rank_signal_drivers(signals: DataFrame, keywords: Keywords) -> DataFrame:
    """Return sentences containing hawkish or dovish terms, with their contribution to the statement's net score.

    ``place`` ranks a statement's sentences by absolute ``contribution``, with earlier sentences first on ties.
    Counting and sorting use array functions within each row to avoid a shuffle.
    """

    def count_keywords(lowercase_sentence: Column, index: Column) -> Column:
        hawk, dove = (
            count_terms(lowercase_sentence, terms, keywords.whole_words)
            for terms in (keywords.hawkish, keywords.dovish)
        )
        return struct(index.alias("index"), hawk.alias("hawk"), dove.alias("dove"))

    matches = F.filter(
        transform(transform("pieces", lower), count_keywords),
        lambda match: match.hawk + match.dove > 0,
    )
    ranked = sort_array(
        transform(matches, lambda match: struct(-F.abs(match.hawk - match.dove), match))
    )
    drivers = transform(
        ranked.cast(
            "array<struct<weight: long, found: struct<index: int, hawk: long, dove: long>>>"
        ).found,
        lambda match, rank: struct(
            (match["index"] + 1).alias("position"),
            get("pieces", match["index"]).alias("sentence"),
            match.hawk.alias("hawk_count"),
            match.dove.alias("dove_count"),
            (100 * (match.hawk - match.dove) / col("word_count")).alias("contribution"),
            (rank + 1).alias("place"),
        ),
    )
    with_sentences = signals.withColumn(
        "pieces", split_sentences("cleaned_text", min_length=1)
    )
    return with_sentences.select("doc_id", inline(drivers), "stance")


def compute_all_signals(
    statements: DataFrame,
    keywords: Keywords,
    lexicon: DataFrame,
    rules: TextRules = TextRules(),
) -> DataFrame:
    """Return each statement's market, dates, keyword signals and sentiment, cleaning its text only once."""
    scored = with_keyword_signals(clean_statements(statements, rules), keywords, rules)
    projected = scored.select(
        "doc_id", "market", "stmt_date", "stmt_year", *KEYWORD_SIGNALS, "cleaned_text"
    )
    return aggregate_document_sentiment(projected, lexicon, "doc_id", "cleaned_text")


def compute_tone_scores(cleaned: DataFrame, model: ToneModel) -> DataFrame:
    """Average tone probabilities over each statement's chunks and map the most probable tone to a stance."""
    tone_scores = score_document_tones(cleaned, model, "doc_id", "cleaned_text")
    return tone_scores.withColumn("tone_stance", argmax_label(STANCE_TO_TONE_COLUMN))


def compare_stance_by_match_mode(
    statements: DataFrame, keywords: Keywords
) -> DataFrame:
    """Count each market's statements by their stance under substring matching and under whole-word matching."""
    substring_signals = with_keyword_signals(
        clean_statements(statements), replace(keywords, whole_words=False)
    )
    substring_stances = substring_signals.selectExpr(
        "market", "cleaned_text", "stance AS substring_stance"
    )
    whole_word_signals = with_keyword_signals(
        substring_stances, replace(keywords, whole_words=True)
    )
    grouped = whole_word_signals.groupBy(
        "market", "substring_stance", col("stance").alias("whole_word_stance")
    )
    return grouped.agg(count("*").alias("n_statements"))


def corpus_overview(signals: DataFrame) -> DataFrame:
    """Summarise each market's stance counts, date range, word counts and longest statement (earliest on ties)."""
    return signals.groupBy("market").agg(
        expr("count(1) AS n_statements"),
        *(
            expr(f"count_if(stance = '{name}') AS n_{name.lower()}")
            for name in ("Hawkish", "Neutral", "Dovish")
        ),
        expr("min(stmt_date) AS first_date"),
        expr("max(stmt_date) AS last_date"),
        expr("avg(word_count) AS mean_words"),
        expr("max(word_count) AS max_words"),
        expr(
            "min_by(doc_id, struct(-word_count, stmt_date IS NULL, stmt_date, doc_id)) AS longest_doc_id"
        ),
    )


def annual_means(signals: DataFrame) -> DataFrame:
    """Compute mean hawkishness, sentiment and uncertainty by market and archive year."""
    return (
        signals.filter("stmt_year IS NOT NULL")
        .groupBy("market", "stmt_year")
        .agg(
            expr("count(1) AS n_statements"),
            expr("avg(net_hawk_score) AS mean_net_hawk_score"),
            expr("avg(sentiment_mean) AS mean_sentiment"),
            expr("avg(uncertainty_count) AS mean_uncertainty_count"),
        )
    )
