"""Clean credit card accounts and profile them by default outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, when

from ledgerloom.functions.numeric import clip
from ledgerloom.operators.cleaning import merge_duplicates, non_finite_to_null, recode
from ledgerloom.operators.quantiles import exact_quantiles, histogram
from ledgerloom.sources.workspace import checkpoint

# The six months of history, newest first.
MONTHS = ["sep", "aug", "jul", "jun", "may", "apr"]
STATUS_COLUMNS = [f"pay_{month}" for month in MONTHS]
BILL_COLUMNS = [f"bill_{month}" for month in MONTHS]
PAYMENT_COLUMNS = [f"paid_{month}" for month in MONTHS]

# Source columns number the months from 1, except for the latest payment status, which is numbered 0.
COLUMN_RENAMES = {
    "limit_bal": "credit_limit",
    **{
        f"pay_{number}": name
        for number, name in zip([0, 2, 3, 4, 5, 6], STATUS_COLUMNS)
    },
    **{f"bill_amt{number}": name for number, name in enumerate(BILL_COLUMNS, 1)},
    **{f"pay_amt{number}": name for number, name in enumerate(PAYMENT_COLUMNS, 1)},
    "default_next_month": "label",
}

# Mapping from undocumented codes to the "other" code, and the documented range of payment statuses.
UNDOCUMENTED_CODES = {"education": {0: 4, 5: 4, 6: 4}, "marriage": {0: 3}}
STATUS_RANGE = (-2, 9)

# Display names for the documented codes.
CODE_NAMES = {
    "education": {"1": "Graduate", "2": "University", "3": "High School", "4": "Other"},
    "marriage": {"1": "Married", "2": "Single", "3": "Other"},
}
OUTCOME_NAMES = ("Default", "No Default")

HISTOGRAM_BINS = {"credit_limit": 80, "age": 40}
CORRELATED_COLUMNS = [
    "label",
    "credit_limit",
    "age",
    *STATUS_COLUMNS[:3],
    "bill_sep",
    "paid_sep",
    "bill_aug",
    "paid_aug",
]


def rename_account_columns(raw_df: DataFrame) -> DataFrame:
    return raw_df.toDF(*(COLUMN_RENAMES.get(name, name) for name in raw_df.columns))


def clean_accounts(renamed_df: DataFrame) -> DataFrame:
    """Map undocumented codes to documented ones and deduplicate accounts entered under multiple ids."""
    recoded_df = recode(non_finite_to_null(renamed_df), UNDOCUMENTED_CODES)
    return merge_duplicates(
        recoded_df.withColumns(
            {name: clip(name, *STATUS_RANGE) for name in STATUS_COLUMNS}
        ),
        "id",
    )


def filter_labelled(accounts: DataFrame) -> DataFrame:
    """Return the accounts with a known outcome."""
    return accounts.filter("label IN (0, 1)")


def count_late_months() -> Column:
    """Count the delinquent months in the account's six-month history."""
    return expr(" + ".join(f"if({status} > 0, 1, 0)" for status in STATUS_COLUMNS))


def compute_default_rates(accounts: DataFrame) -> DataFrame:
    """Compute the default rate overall and by latest status, education, marital status and number of late months."""
    dimensions = {
        "all": lit("all"),
        "pay_sep": col("pay_sep"),
        "education": col("education"),
        "marriage": col("marriage"),
        "n_late_payments": count_late_months(),
    }
    wide_df = filter_labelled(accounts).select(
        "label",
        *(value.cast("string").alias(name) for name, value in dimensions.items()),
    )
    long_df = recode(wide_df, CODE_NAMES).unpivot(
        "label", list(dimensions), "dimension", "segment"
    )
    return (
        long_df.dropna(subset=["segment"])
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("n_accounts"),
            F.sum("label").alias("n_defaults"),
            avg("label").alias("default_rate"),
        )
    )


def compute_distributions_by_outcome(accounts: DataFrame) -> DataFrame:
    """Compute histograms and medians of credit limit and age per outcome, with bins shared across outcomes."""
    measures = list(HISTOGRAM_BINS)
    long_df = checkpoint(filter_labelled(accounts).select("label", *measures)).unpivot(
        "label", measures, "measure", "value"
    )
    n_bins = coalesce(
        *(when(col("measure") == name, count) for name, count in HISTOGRAM_BINS.items())
    )
    medians = exact_quantiles(
        long_df, ["measure", "label"], "value", {"label_median": 0.5}
    )
    return histogram(long_df, "value", n_bins, ["measure"], ["label"]).join(
        medians, ["measure", "label"]
    )


def join_scores_to_outcomes(
    bureau_scores: DataFrame, raw_accounts: DataFrame
) -> DataFrame:
    """Join valid, deduplicated bureau scores to known outcomes, returning ``(model, id, label, score)``."""
    outcomes = filter_labelled(
        raw_accounts.selectExpr("id AS account_id", "default_next_month AS label")
    )
    valid_scores = bureau_scores.filter("score BETWEEN 0 AND 1").distinct()
    return valid_scores.join(outcomes, "account_id").selectExpr(
        "model", "account_id AS id", "label", "score"
    )
