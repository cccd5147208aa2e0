"""Schemas and read helpers for the raw Parquet tables."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "cafe_transactions": """
        txn_id string, item string, quantity string, unit_price string, total string,
        payment_method string, location string, txn_date string, customer_id bigint""",
    "layoff_reports": """
        company string, location string, total_laid_off bigint, layoff_date date,
        percentage_laid_off string, industry string, source string, stage string,
        funds_raised double, country string, date_added date""",
    "card_accounts": """
        id bigint, limit_bal double, sex int, education int, marriage int, age int,
        pay_0 int, pay_2 int, pay_3 int, pay_4 int, pay_5 int, pay_6 int,
        bill_amt1 double, bill_amt2 double, bill_amt3 double,
        bill_amt4 double, bill_amt5 double, bill_amt6 double,
        pay_amt1 double, pay_amt2 double, pay_amt3 double,
        pay_amt4 double, pay_amt5 double, pay_amt6 double,
        default_next_month int""",
    "bureau_scores": "account_id bigint, model string, score double",
    "assets": "ticker string, asset string, market string, asset_class string, benchmark_ticker string",
    "price_bars": """
        ticker string, bar_date date, open double, high double, low double, close double,
        volume double, fetched_at timestamp_ntz""",
    "asset_events": "event_id bigint, ticker string, event_date date, label string",
    "crawled_pages": "url string, html string, index_year int, market string",
    "statements": "doc_id bigint, market string, stmt_date date, stmt_year int, url string, text string",
    "tone_passages": "passage_id bigint, text string, tone string",
    "policy_terms": "category string, term string",
    "word_valence": "token string, valence double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's ``NAME.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def task_count(df: DataFrame) -> int:
    """Return the number of tasks to use for expensive work on a file scan: one per split, and at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file or checkpoint scan, if needed, before expensive per-row work.

    With fewer than two splits per core, a few large row groups would leave cores idle, so the rows are
    repartitioned round-robin. Larger scans are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= 2 * n_cores else df.repartition(n_cores)


def rows_per_file(df: DataFrame, files_per_core: int = 1) -> int:
    """Return the per-file row limit that writes ``df`` as about ``files_per_core`` files per core, without a shuffle."""
    return max(
        ceil(
            df.count()
            / (files_per_core * df.sparkSession.sparkContext.defaultParallelism)
        ),
        1,
    )
