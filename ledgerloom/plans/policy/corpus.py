"""Build a corpus from crawled pages. Yearly index pages link to release pages, which contain the statements."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256
from json import dumps

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    expr,
    inline_outer,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    when,
)

from ledgerloom.functions import markup
from ledgerloom.functions.parsing import parse_compact_date
from ledgerloom.functions.text import string_array
from ledgerloom.operators.joins import fan_out, semi_join
from ledgerloom.sources.workspace import checkpoint

# Default range of archive years to collect, inclusive.
FIRST_YEAR, LAST_YEAR = 2015, 2024

# Patterns for matching statement links on the authorities' sites and extracting the date from the URL.
RELEASE_PATH = "/newsevents/pressreleases/monetary"
LINK_PHRASES = ("press release", "statement")
DATE_IN_URL = "monetary([0-9]{8})"

# The known page layouts, in order of preference.
LAYOUTS = (
    markup.Container("column", "div", "class", r"(?s)col-xs-12.*col-sm-8"),
    markup.Container("article", "div", "id", r"\Aarticle\Z"),
    markup.Container("release_info", "div", "class", r"(?<!\S)release-info(?!\S)"),
)

CORPUS_COLUMNS = ["market", "stmt_date", "stmt_year", "url", "text"]


@dataclass(frozen=True)
class SiteRules:
    """Rules for extracting statements from a site.

    A statement link has ``link_path`` in its URL and one of ``link_phrases`` in its text (case-insensitive). The
    first capture group of ``date_pattern`` extracts ``yyyyMMdd`` from the URL. Text comes from the first matching
    entry in ``containers``. If none matches, the text is truncated to ``unknown_layout_length`` when that is set.
    """

    link_path: str = RELEASE_PATH
    link_phrases: Sequence[str] = LINK_PHRASES
    date_pattern: str = DATE_IN_URL
    containers: Sequence[markup.Container] = LAYOUTS
    unknown_layout_length: int | None = None

    def label(self) -> str:
        """Return a directory name derived from the rules, so stored output is never reused under different rules."""
        prefix = (
            "whole"
            if self.unknown_layout_length is None
            else f"cut{self.unknown_layout_length}"
        )
        return f"{prefix}_{sha256(dumps(astuple(self)).encode()).hexdigest()[:12]}"


def filter_index_pages(
    pages_df: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    return pages_df.filter(col("index_year").between(first_year, last_year))


def filter_release_pages(pages_df: DataFrame, site: SiteRules) -> DataFrame:
    """Keep pages whose URL contains the site's statement link path."""
    return pages_df.filter(col("url").contains(site.link_path))


def statement_links(
    index_pages_df: DataFrame, site: SiteRules = SiteRules()
) -> DataFrame:
    """Extract statement links from index pages as absolute URLs. Repeated links are not deduplicated."""
    fetched_df = index_pages_df.filter("html IS NOT NULL")
    anchors_df = fetched_df.select(
        "url",
        "index_year",
        "market",
        inline_outer(markup.links("html", site.link_path)),
    )
    link_text = lower("text")
    has_link_phrase = exists(
        string_array(site.link_phrases),
        lambda phrase: link_text.contains(lower(phrase)),
    )
    return anchors_df.filter(has_link_phrase).select(
        col("url").alias("index_url"),
        "index_year",
        "market",
        expr(
            "if(startswith(href, '/'), regexp_extract(url, '^[^:/?#]+://[^/?#]*', 0) || href, href) AS url"
        ),
        link_text.alias("link_text"),
    )


def page_bodies(pages_df: DataFrame, site: SiteRules = SiteRules()) -> DataFrame:
    """Extract each fetched page's main ``text``, its source ``container`` and the ``was_cut`` truncation flag."""
    parsed_df = pages_df.filter("html IS NOT NULL").select(
        "url", markup.extract_body("html", site.containers).alias("body")
    )
    max_length = lit(site.unknown_layout_length).cast("int")
    is_truncated = (col("container") == markup.WHOLE_PAGE) & coalesce(
        length("text") > max_length, lit(False)
    )
    text = when(is_truncated, left("text", max_length)).otherwise(col("text"))
    return parsed_df.select("url", "body.*").withColumns(
        {"text": text, "was_cut": is_truncated}
    )


def extract_fetch_results(pages_df: DataFrame, site: SiteRules) -> DataFrame:
    """Return the ``page_bodies`` rows, plus a row with null text for each ``failed`` fetch."""
    failed_df = pages_df.filter("html IS NULL").selectExpr("url", "true AS failed")
    return (
        page_bodies(pages_df, site)
        .withColumn("failed", lit(False))
        .unionByName(failed_df, allowMissingColumns=True)
    )


def with_url_date(df: DataFrame, site: SiteRules) -> DataFrame:
    """Parse ``stmt_date`` from ``url``, and set ``bad_date`` when the matched digits are not a valid date."""
    parsed_df = df.withColumn("_digits", regexp_extract("url", site.date_pattern, 1))
    parsed_df = parsed_df.withColumn("stmt_date", parse_compact_date("_digits"))
    return parsed_df.withColumn(
        "bad_date", expr("_digits != '' AND stmt_date IS NULL")
    ).drop("_digits")


def resolve_statement_links(
    pages_df: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    site: SiteRules = SiteRules(),
) -> DataFrame:
    """Return one row per statement link and per failed index page, with any rejection reason in ``problem``.

    Only linked pages are parsed, and each is parsed once regardless of how many links point to it.
    """
    index_pages_df = filter_index_pages(pages_df, first_year, last_year)
    links_df = checkpoint(statement_links(index_pages_df, site))
    targets_df = extract_fetch_results(
        semi_join(filter_release_pages(pages_df, site), links_df, "url"), site
    )
    reject_reason = expr("""
        CASE WHEN failed IS NULL THEN 'dead_link' WHEN failed THEN 'page_failed'
             WHEN bad_date THEN 'impossible_date' END""")
    resolved_df = with_url_date(
        fan_out(links_df, targets_df, ["url"], "index_url", "left"), site
    ).withColumn("problem", reject_reason)

    failed_indexes_df = index_pages_df.filter("html IS NULL").withColumn(
        "problem", lit("index_failed")
    )
    results_df = resolved_df.unionByName(failed_indexes_df, allowMissingColumns=True)
    return results_df.withColumnRenamed("index_year", "stmt_year").select(
        *CORPUS_COLUMNS, "was_cut", "problem"
    )
