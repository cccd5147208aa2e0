"""Statement jobs that read raw pages, texts and prices from ``data_dir`` and write tables and models to ``output_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from ledgerloom.functions.numeric import argmax_label
from ledgerloom.operators.sentiment import aggregate_document_sentiment
from ledgerloom.operators.splitting import split_by_hash
from ledgerloom.operators.tone import (
    PROBABILITY_COLUMNS,
    TONES,
    PretrainedToneModel,
    ToneModel,
    TrainedToneModel,
)
from ledgerloom.plans.market.bars import between, read_series
from ledgerloom.plans.policy.corpus import (
    CORPUS_COLUMNS,
    FIRST_YEAR,
    LAST_YEAR,
    SiteRules,
    resolve_statement_links,
)
from ledgerloom.plans.policy.events import event_outcomes, with_market_data
from ledgerloom.plans.policy.signals import (
    TONE_SIGNALS,
    compute_all_signals,
    clean_statements,
    compute_tone_scores,
    with_keyword_signals,
)
from ledgerloom.plans.policy.studies import (
    SIGNALS,
    correlation_screen,
    top_correlations,
    with_correlation_rank,
)
from ledgerloom.plans.policy.wording import Keywords, TextRules
from ledgerloom.plans.results import JobResult, compute_metrics, finish_job
from ledgerloom.sources.onnx_models import text_classifier_loader
from ledgerloom.sources.store import VersionedOutput, StoredTable
from ledgerloom.sources.tables import read_table, spread
from ledgerloom.sources.workspace import checkpoint

DATE_ORDER = ("stmt_date", "doc_id")


def statement_links_table(
    spark: SparkSession,
    output_dir: str,
    first_year: int,
    last_year: int,
    site: SiteRules = SiteRules(),
) -> StoredTable:
    """Return the corpus table for a year range, which also holds rejected URLs and their ``problem``."""
    return StoredTable(
        spark, f"{output_dir}/corpus/{first_year}_{last_year}_{site.label()}"
    )


def ingest_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    site: SiteRules = SiteRules(),
) -> JobResult:
    """Ingest the statements linked from the yearly index pages, reusing any output for the same years and rules.

    The report counts statements and truncated pages, plus failed index pages and dropped links grouped by
    reason.
    """
    resolved_links = statement_links_table(
        spark, output_dir, first_year, last_year, site
    ).read_or_build(
        lambda: resolve_statement_links(
            spread(read_table(spark, data_dir, "crawled_pages")),
            first_year,
            last_year,
            site,
        )
    )
    counts = (
        resolved_links.groupBy("problem")
        .agg(count("*"), expr("count(DISTINCT if(was_cut, url, NULL))"))
        .collect()
    )
    problem_counts = {problem: n for problem, n, _ in counts}
    n_truncated_pages = sum(
        n_truncated for problem, _, n_truncated in counts if problem is None
    )
    corpus = resolved_links.filter("problem IS NULL").select(*CORPUS_COLUMNS)
    report = {
        "statements": problem_counts.pop(None, 0),
        "cut_pages": n_truncated_pages,
        "problems": problem_counts,
    }
    return finish_job("ingest corpus", corpus, ("stmt_date", "url"), **report)


def study_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    site: SiteRules = SiteRules(),
    rules: TextRules = TextRules(),
) -> JobResult:
    """Find the strongest correlations between statement signals and asset returns in each market.

    The corpus and closing prices are saved as intermediate tables so that a later run can resume from them.
    """
    corpus = ingest_corpus(spark, data_dir, output_dir, first_year, last_year, site)
    closes = StoredTable(
        spark, f"{output_dir}/closes/{first_year}_{last_year}"
    ).read_or_build(
        lambda: between(
            read_series(spark, data_dir),
            date(first_year, 1, 1),
            date(last_year + 1, 1, 1),
        )
    )
    assets = read_table(spark, data_dir, "assets")
    keywords = Keywords.from_table(read_table(spark, data_dir, "policy_terms"))

    # IDs are assigned by row position in the stored files, so they are stable across task retries.
    statements = spread(corpus.rows.withColumn("doc_id", monotonically_increasing_id()))
    signals = checkpoint(
        compute_all_signals(
            statements, keywords, read_table(spark, data_dir, "word_valence"), rules
        )
    )
    study_table = StoredTable(
        spark, f"{output_dir}/statement_study/{first_year}_{last_year}"
    )
    study_table.replace(
        top_correlations(correlation_screen(signals, event_outcomes(closes, assets)))
    )
    n_with_market_data = with_market_data(signals, closes, assets).count()
    return finish_job(
        "study statements",
        study_table.read(),
        **corpus.report,
        with_market_data=n_with_market_data,
    )


def _tone_output(spark: SparkSession, output_dir: str) -> VersionedOutput:
    return VersionedOutput(spark, f"{output_dir}/models/tone")


def train_tone_model(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Train and save the tone classifier, and return its predictions for every labelled passage.

    About 20% of the texts are held out. Duplicate texts always go to the same split.
    """
    passages = spread(read_table(spark, data_dir, "tone_passages"))
    labelled = passages.filter(col("tone").isin(TONES) & (col("text") != ""))
    dataset = labelled.withColumn("split", split_by_hash("text"))
    model = TrainedToneModel.fit(dataset.filter("split = 'train'"), "text", "tone")
    model.save(_tone_output(spark, output_dir))
    predicted_label = argmax_label(dict(zip(TONES, PROBABILITY_COLUMNS))).alias(
        "predicted"
    )
    predictions = model.score(dataset, "text").select(
        "passage_id", "tone", "split", *PROBABILITY_COLUMNS, predicted_label
    )
    return finish_job(
        "train tone model", predictions, model=_tone_output(spark, output_dir).path
    )


def tone_model(
    spark: SparkSession, output_dir: str, pretrained_dir: str | None = None
) -> ToneModel:
    """Load the ONNX model from ``pretrained_dir`` if given, otherwise the most recently trained classifier."""
    if pretrained_dir:
        return PretrainedToneModel(text_classifier_loader(spark, pretrained_dir, TONES))
    return TrainedToneModel.load(_tone_output(spark, output_dir))


def _validated_tone_scores(
    cleaned: DataFrame, model: ToneModel
) -> tuple[DataFrame, dict]:
    """Return tone scores and chunk counts. Tolerate individual chunk failures, but raise if every chunk fails."""
    tone_scores = checkpoint(compute_tone_scores(cleaned, model))
    counts = compute_metrics(
        tone_scores,
        chunks="coalesce(sum(n_chunks), 0)",
        failed_chunks="coalesce(sum(n_failed_chunks), 0)",
    )
    if 0 < counts["chunks"] == counts["failed_chunks"]:
        raise RuntimeError(
            f"the tone model scored none of {counts['chunks']} chunks; the executors' logs say why"
        )
    return tone_scores, counts


def score_tones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pretrained_dir: str | None = None,
    rules: TextRules = TextRules(),
) -> JobResult:
    """Score and save each statement's tone using the trained classifier or the ONNX model in ``pretrained_dir``.

    The report counts the chunks that could not be scored. If every chunk fails, the job raises and writes nothing.
    """
    cleaned = clean_statements(spread(read_table(spark, data_dir, "statements")), rules)
    tone_scores, counts = _validated_tone_scores(
        cleaned, tone_model(spark, output_dir, pretrained_dir)
    )
    tone_table = StoredTable(spark, f"{output_dir}/statement_tones")
    tone_table.replace(tone_scores)
    return finish_job("score tones", tone_table.read(), **counts, table=tone_table.path)


def _scorecard_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/statement_scorecard")


def build_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tone: bool = True,
    pretrained_dir: str | None = None,
    rules: TextRules = TextRules(),
    keywords: Keywords | None = None,
    lexicon: DataFrame | None = None,
) -> JobResult:
    """Write one row per statement with its keyword signals, sentence sentiment and, optionally, tone.

    Each text is cleaned once for all scores. Keywords and lexicon default to the tables in ``data_dir``. Tone uses
    the model in ``pretrained_dir`` if given, otherwise the saved classifier, which is trained first if missing.
    """
    keywords = keywords or Keywords.from_table(
        read_table(spark, data_dir, "policy_terms")
    )
    lexicon = (
        read_table(spark, data_dir, "word_valence") if lexicon is None else lexicon
    )
    cleaned = checkpoint(
        clean_statements(spread(read_table(spark, data_dir, "statements")), rules)
    )
    texts = cleaned.select("doc_id", "cleaned_text")
    scores = aggregate_document_sentiment(texts, lexicon, "doc_id", "cleaned_text")
    counts = {}
    if tone:
        if not pretrained_dir and not _tone_output(spark, output_dir).exists():
            train_tone_model(spark, data_dir, output_dir)
        tone_scores, counts = _validated_tone_scores(
            texts, tone_model(spark, output_dir, pretrained_dir)
        )
        scores = scores.join(tone_scores.drop("n_failed_chunks"), "doc_id")
    scorecard_table = _scorecard_table(spark, output_dir)
    scorecard_table.replace(
        with_keyword_signals(cleaned, keywords, rules).join(scores, "doc_id")
    )
    return finish_job(
        "build scorecard",
        scorecard_table.read(),
        DATE_ORDER,
        **counts,
        table=scorecard_table.path,
    )


def screen_signals(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Test and rank the correlation of every scorecard signal with every asset's event returns.

    An existing scorecard is reused, with or without tone. If there is none, one with tone is built first.
    """
    if not _scorecard_table(spark, output_dir).exists():
        build_scorecard(spark, data_dir, output_dir)
    scorecard = _scorecard_table(spark, output_dir).read()
    signal_columns = [
        name for name in (*SIGNALS, *TONE_SIGNALS) if name in scorecard.columns
    ]
    bars = read_series(spark, data_dir)
    assets = read_table(spark, data_dir, "assets")
    screen_table = StoredTable(spark, f"{output_dir}/signal_screen")
    screen_table.replace(
        with_correlation_rank(
            correlation_screen(scorecard, event_outcomes(bars, assets), signal_columns)
        )
    )
    n_with_market_data = with_market_data(
        scorecard.select("market", "stmt_date"), bars, assets
    ).count()
    return finish_job(
        "screen signals",
        screen_table.read(),
        ("market", "place"),
        signals=signal_columns,
        with_market_data=n_with_market_data,
    )
