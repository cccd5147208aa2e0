"""Incrementally maintain a corpus of full statement texts and pending links from a stream of crawled pages.

A page may arrive before or after the index pages that link to it, so one table holds a small metadata row for every
linked or fetched URL. It is partitioned by the date in the URL, and a batch overwrites only the affected partitions.
Texts are stored in a second table partitioned by batch. They are written once, before the rows that reference them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.merging import upsert
from ledgerloom.plans.policy import corpus
from ledgerloom.sources.store import StoredTable, month_partition_expr
from ledgerloom.sources.workspace import checkpoint
from ledgerloom.streaming.arrivals import FileStreamSource

UNDATED_PARTITIONS = 16


def _urls_table(spark: SparkSession, corpus_dir: str) -> StoredTable:
    partition_expr = f"coalesce({month_partition_expr('stmt_date', 3)}, -1 - pmod(xxhash64(url), {UNDATED_PARTITIONS}))"
    return StoredTable(
        spark, f"{corpus_dir}/addresses", part=partition_expr, sort_by=["url"]
    )


def _bodies_table(spark: SparkSession, corpus_dir: str) -> StoredTable:
    return StoredTable(spark, f"{corpus_dir}/bodies", part="batch_id", sort_by=["url"])


def _deduplicate_pages(
    pages: DataFrame, site: corpus.SiteRules, batch_id: Column
) -> DataFrame:
    """Return one ``page`` and ``text`` per URL, chosen by content so the result does not depend on row order."""
    page = struct(
        "container",
        xxhash64("text").alias("digest"),
        "failed",
        batch_id.alias("batch_id"),
    )
    fetch_results = corpus.extract_fetch_results(
        corpus.filter_release_pages(pages, site), site
    )
    deduplicated = fetch_results.groupBy("url").agg(
        F.max(struct(page.alias("page"), "text")).alias("best")
    )
    return checkpoint(deduplicated.select("url", "best.*"))


def _build_url_updates(links: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Aggregate a batch into one update per URL with ``n_links``, ``first_link`` and the fetched ``page``."""
    links_and_pages = links.select(
        "url", struct("index_year", "index_url", "market").alias("link")
    ).unionByName(fetched_pages.select("url", "page"), allowMissingColumns=True)
    aggregations = (
        count("link").alias("n_links"),
        F.min("link").alias("first_link"),
        F.max("page").alias("page"),
    )
    return links_and_pages.groupBy("url").agg(*aggregations)


def _merged(rows: DataFrame) -> DataFrame:
    """Merge each URL's existing and incoming rows, without double-counting links if they share a batch ID."""
    return rows.groupBy("url", "stmt_date", "bad_date").agg(
        expr(
            "if(min(batch_id) = max(batch_id), max(n_links), sum(n_links)) AS n_links"
        ),
        F.min("first_link").alias("first_link"),
        F.max("page").alias("page"),
        F.max("batch_id").alias("batch_id"),
    )


def read_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return every linked URL with its ``status``, plus its ``container`` and ``text`` if it has been collected."""
    status_sql = """
        CASE WHEN page IS NULL THEN 'waiting' WHEN page.failed THEN 'failed' WHEN bad_date THEN 'bad_date'
             ELSE 'collected' END AS status"""
    linked_urls = (
        _urls_table(spark, corpus_dir)
        .read()
        .filter("n_links > 0")
        .withColumn("batch_id", col("page.batch_id"))
    )
    return linked_urls.join(
        _bodies_table(spark, corpus_dir).read(), ["url", "batch_id"], "left"
    ).selectExpr(
        *[
            "url",
            "first_link.market",
            "first_link.index_year AS stmt_year",
            "stmt_date",
            "n_links",
            status_sql,
        ],
        "if(status = 'collected', page.container, NULL) AS container",
        "if(status = 'collected', text, NULL) AS text",
    )


def start_corpus_refresh_stream(
    spark: SparkSession,
    source: FileStreamSource,
    corpus_dir: str,
    first_year: int,
    last_year: int,
    site: corpus.SiteRules,
) -> StreamingQuery:
    """Start a streaming query that parses crawled pages on arrival and upserts them into the ``corpus_dir`` tables."""

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("long")
        fetched_pages = _deduplicate_pages(pages, site, batch_id_col)
        _bodies_table(pages.sparkSession, corpus_dir).replace_parts(
            fetched_pages.select("url", "page.batch_id", "text").dropna()
        )
        links = corpus.statement_links(
            corpus.filter_index_pages(pages, first_year, last_year), site
        )
        updates = corpus.with_url_date(
            _build_url_updates(links, fetched_pages), site
        ).withColumn("batch_id", batch_id_col)
        upsert(
            _urls_table(pages.sparkSession, corpus_dir), checkpoint(updates), _merged
        )

    return source.start(
        source.read(spark, "crawled_pages").writeStream.foreachBatch(process_batch),
        f"{corpus_dir}/progress",
    )
