"""Score policy statements as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.policy.signals import clean_statements, with_keyword_signals
from ledgerloom.plans.policy.wording import Keywords, TextRules
from ledgerloom.streaming.arrivals import FileStreamSource

COLUMNS = [
    *["doc_id", "market", "stmt_date"],
    *["word_count", "hawk_count", "dove_count", "uncertainty_count", "net_hawk_score"],
]


def start_statement_signals_stream(
    spark: SparkSession,
    source: FileStreamSource,
    keywords: Keywords,
    output_dir: str,
    rules: TextRules = TextRules(),
) -> StreamingQuery:
    """Start a streaming query that appends each statement's signals to a Parquet table.

    Scoring is stateless, so late statements are never dropped. The file sink's metadata log prevents duplicates
    when a batch is retried.
    """
    cleaned = clean_statements(source.read(spark, "statements"), rules)
    signals = with_keyword_signals(cleaned, keywords, rules).select(
        *COLUMNS, *rules.mentions, "stance"
    )
    writer = signals.writeStream.format("parquet").option(
        "path", f"{output_dir}/statement_signals"
    )
    return source.start(writer, f"{output_dir}/progress/statement_signals")


def read_statement_signals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the signals from all committed batches."""
    return spark.read.parquet(f"{output_dir}/statement_signals")
