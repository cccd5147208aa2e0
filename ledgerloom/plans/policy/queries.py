"""Statement queries over the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.sentiment import aggregate_document_sentiment, score_sentences
from ledgerloom.operators.summaries import compute_box_plot_statistics
from ledgerloom.operators.tone import chunk_documents
from ledgerloom.plans.market.bars import read_series
from ledgerloom.plans.policy import corpus, events, jobs, signals, studies
from ledgerloom.plans.policy.wording import MENTION_PATTERNS, Keywords
from ledgerloom.sources.tables import read_table, spread
from ledgerloom.sources.workspace import checkpoint, new_scratch_path

# Pages with an unknown layout are mostly navigation, so the three queries that use page text truncate them.
_SITE_RULES = corpus.SiteRules(unknown_layout_length=5_000)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawled_pages")


def _read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "statements"))


def _read_keywords(spark: SparkSession, data_dir: str) -> Keywords:
    return Keywords.from_table(read_table(spark, data_dir, "policy_terms"))


def _read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_valence")


def _read_market_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_series(spark, data_dir), read_table(spark, data_dir, "assets")


def _load_event_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_outcomes(*_read_market_data(spark, data_dir))


def _load_all_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.compute_all_signals(
        _read_statements(spark, data_dir),
        _read_keywords(spark, data_dir),
        _read_lexicon(spark, data_dir),
    )


def _checkpoint_signals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Checkpoint the selected signal columns per statement so that the texts are scanned only once."""
    return checkpoint(
        statement_signals(spark, data_dir).select(
            "doc_id", "market", "stmt_date", *columns
        )
    )


def _scores_with_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.with_market_data(
        _checkpoint_signals(spark, data_dir, "net_hawk_score"),
        *_read_market_data(spark, data_dir),
    )


def _load_event_returns(
    spark: SparkSession, data_dir: str, own_calendars: bool
) -> DataFrame:
    statements = read_table(spark, data_dir, "statements")
    returns = events.with_event_returns(
        statements, *_read_market_data(spark, data_dir), own_calendars=own_calendars
    )
    return returns.select(
        "doc_id", "market", "ticker", "stmt_date", "anchor_date", *events.HORIZONS
    )


def statement_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract policy statement links from the yearly index pages."""
    return corpus.statement_links(
        corpus.filter_index_pages(_read_pages(spark, data_dir))
    )


def page_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each crawled page, truncated to 5,000 characters if the layout is unknown."""
    return corpus.page_bodies(spread(_read_pages(spark, data_dir)), _SITE_RULES).drop(
        "was_cut"
    )


def corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the corpus of dated statements linked from the index pages."""
    return jobs.ingest_corpus(
        spark, data_dir, new_scratch_path(spark, "policy"), site=_SITE_RULES
    ).rows


def statement_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate and normalise whitespace in each statement."""
    return signals.clean_statements(
        _read_statements(spark, data_dir).select("doc_id", "text")
    )


def statement_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's keyword counts and scores, policy mentions and stance."""
    cleaned = signals.clean_statements(_read_statements(spark, data_dir))
    return signals.with_keyword_signals(cleaned, _read_keywords(spark, data_dir))


def statement_signal_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sentences by their contribution to each statement's hawkish or dovish score."""
    return signals.rank_signal_drivers(
        statement_signals(spark, data_dir), _read_keywords(spark, data_dir)
    )


def statement_mention_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each statement mentions a rate increase, cut or hold, or quantitative easing or tightening."""
    return signals.with_mentions(statement_clean_text(spark, data_dir)).select(
        "doc_id", *MENTION_PATTERNS
    )


def sentence_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon-based polarity of every sentence in each statement."""
    cleaned = statement_clean_text(spark, data_dir)
    return score_sentences(
        cleaned, _read_lexicon(spark, data_dir), "doc_id", "cleaned_text"
    )


def statement_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of sentence polarities in each statement."""
    cleaned = statement_clean_text(spark, data_dir)
    return aggregate_document_sentiment(
        cleaned, _read_lexicon(spark, data_dir), "doc_id", "cleaned_text"
    )


def statement_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned statements into 400-word chunks."""
    return chunk_documents(
        statement_clean_text(spark, data_dir), "doc_id", "cleaned_text"
    ).dropna(subset=["chunk"])


def tone_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tone classifier and return its probabilities for every labelled passage."""
    return jobs.train_tone_model(
        spark, data_dir, new_scratch_path(spark, "policy")
    ).rows


def statement_tone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tone classifier and return each statement's tone probabilities and stance."""
    output_dir = new_scratch_path(spark, "policy")
    jobs.train_tone_model(spark, data_dir, output_dir)
    tone_scores = signals.compute_tone_scores(
        statement_clean_text(spark, data_dir), jobs.tone_model(spark, output_dir)
    )
    return tone_scores.drop("n_failed_chunks")


def statement_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of keyword signals, sentence sentiment and tone per statement."""
    return jobs.build_scorecard(spark, data_dir, new_scratch_path(spark, "policy")).rows


def corpus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each market's statements: date range, stance counts, mean length and longest statement."""
    return signals.corpus_overview(statement_signals(spark, data_dir))


def annual_signal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean hawkishness, sentiment and uncertainty by market and year."""
    return signals.annual_means(_load_all_signals(spark, data_dir))


def stance_matching_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many statements change stance under whole-word keyword matching."""
    return signals.compare_stance_by_match_mode(
        _read_statements(spark, data_dir), _read_keywords(spark, data_dir)
    )


def event_window_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's returns before, on and after each statement date in its market."""
    return _load_event_returns(spark, data_dir, own_calendars=False)


def trading_day_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event returns on each asset's own trading calendar, so that weekends leave no gaps."""
    return _load_event_returns(spark, data_dir, own_calendars=True)


def stance_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each asset's statement-day returns by stance, with a linear fit per stance."""
    scored = _checkpoint_signals(spark, data_dir, "net_hawk_score", "stance")
    return studies.returns_by_stance(
        events.with_event_returns(scored, *_read_market_data(spark, data_dir))
    )


def stance_return_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each asset's statement-day returns by stance."""
    returns = events.with_event_returns(
        _checkpoint_signals(spark, data_dir, "stance"),
        *_read_market_data(spark, data_dir),
    )
    return compute_box_plot_statistics(
        returns, ["market", "ticker", "stance"], "day0_ret"
    )


def statement_day_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's statement-day volatility, beta and correlation relative to its benchmark."""
    statements = read_table(spark, data_dir, "statements")
    assets = read_table(spark, data_dir, "assets")
    return studies.compare_to_benchmark(
        statements, _load_event_outcomes(spark, data_dir), assets
    )


def correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Pearson and Spearman tests of every signal against every asset's event returns."""
    return studies.correlation_screen(
        checkpoint(_load_all_signals(spark, data_dir)),
        _load_event_outcomes(spark, data_dir),
    )


def tone_correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Pearson and Spearman tests of the tone probabilities against every asset's event returns."""
    dates = read_table(spark, data_dir, "statements").select(
        "doc_id", "market", "stmt_date"
    )
    scored = checkpoint(statement_tone_scores(spark, data_dir).join(dates, "doc_id"))
    return studies.correlation_screen(
        scored, _load_event_outcomes(spark, data_dir), signals.TONE_SIGNALS
    )


def all_signal_correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test all seven scorecard signals against every asset's event returns and rank the results per market."""
    return jobs.screen_signals(spark, data_dir, new_scratch_path(spark, "policy")).rows


def lagged_signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the previous statement's hawkishness predicts an asset's return on the next statement day."""
    lagged = checkpoint(
        events.with_previous_score(_scores_with_market_data(spark, data_dir))
    )
    return studies.lagged_correlation(lagged, _load_event_outcomes(spark, data_dir))


def statement_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each statement as a hawkish surprise, a dovish surprise or neither, based on its change in score."""
    return events.with_surprises(_scores_with_market_data(spark, data_dir))


def surprise_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each asset's statement-day returns for hawkish surprises, dovish surprises and no surprise."""
    surprises = statement_surprises(spark, data_dir)
    return studies.returns_by_surprise(
        events.with_event_returns(surprises, *_read_market_data(spark, data_dir))
    )


def surprise_return_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each asset's statement-day returns by surprise type."""
    returns = events.with_event_returns(
        statement_surprises(spark, data_dir), *_read_market_data(spark, data_dir)
    )
    return compute_box_plot_statistics(
        returns, ["market", "ticker", "surprise_type"], "day0_ret"
    )


def uncertainty_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate uncertainty keyword counts with the subsequent volatility of the market's assets."""
    scored = _checkpoint_signals(spark, data_dir, "uncertainty_count")
    return studies.volatility_by_uncertainty(
        events.with_realised_volatility(scored, *_read_market_data(spark, data_dir))
    )


def statement_market_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study on crawled pages and prices, returning each market's top 15 signal-return correlations."""
    return jobs.study_statements(
        spark, data_dir, new_scratch_path(spark, "policy"), site=_SITE_RULES
    ).rows
