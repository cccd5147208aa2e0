"""Standardise raw layoff reports and identify data quality issues before any rows are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, isnull, when

from ledgerloom.functions.parsing import parse_percent
from ledgerloom.operators.cleaning import recode
from ledgerloom.operators.profiling import value_counts

# Maps country abbreviations to full names; the raw reports contain both forms.
COUNTRY_NAMES = {"UAE": "United Arab Emirates"}


def clean_reports(raw: DataFrame) -> DataFrame:
    """Parse the percentage into ``share_laid_off``, normalise country names and drop rows with both measures null.

    Duplicates are kept because they may be separate layoffs of the same size; deduplication is left to the caller.
    """
    parsed = raw.withColumn("percentage_laid_off", parse_percent("percentage_laid_off"))
    standardised = recode(
        parsed.withColumnRenamed("percentage_laid_off", "share_laid_off"),
        {"country": COUNTRY_NAMES},
    )
    return standardised.filter(
        "total_laid_off IS NOT NULL OR share_laid_off IS NOT NULL"
    )


def find_missing_fields(raw: DataFrame) -> DataFrame:
    """Return one row per raw report and problem: ``no_industry``, or ``no_measures`` for rows that cleaning drops."""
    problems = array(
        when(expr("industry IS NULL OR industry = ''"), "no_industry"),
        when(
            isnull("total_laid_off") & parse_percent("percentage_laid_off").isNull(),
            "no_measures",
        ),
    )
    output_columns = [
        "company",
        "layoff_date",
        "industry",
        "total_laid_off",
        "percentage_laid_off",
        "source",
    ]
    return raw.select(explode(problems).alias("problem"), *output_columns).dropna(
        subset=["problem"]
    )


def count_spellings(raw: DataFrame) -> DataFrame:
    """Count the reports for each distinct spelling of company, industry and country."""
    return value_counts(raw, ["company", "industry", "country"]).withColumnRenamed(
        "n", "n_rows"
    )
