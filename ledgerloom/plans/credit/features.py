"""Behavioural features for cleaned accounts. Each feature is computed from a single row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, log1p, try_divide

from ledgerloom.functions.numeric import clip, clip_or_low, in_bin, row_mean, row_sum
from ledgerloom.plans.credit.accounts import (
    BILL_COLUMNS,
    MONTHS,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
    count_late_months,
)

UTILISATION_COLUMNS = [f"util_{month}" for month in MONTHS]
PAY_RATIO_COLUMNS = [f"pay_ratio_{month}" for month in MONTHS]

# Clip ratios so that a very small credit limit or bill cannot dominate a feature.
RATIO_RANGE = (0.0, 2.0)

# Age group bounds; the upper bound is inclusive.
AGE_GROUPS = {
    "age_to_25": (0, 25),
    "age_25_35": (25, 35),
    "age_35_50": (35, 50),
    "age_over_50": (50, 200),
}

# The 30 input features of the credit default models.
MODEL_FEATURES = [
    *["n_late_payments", "max_delay", "avg_delay", "paid_duly_last", "delay_trend"],
    *["avg_utilisation", "max_utilisation", "util_sep", "util_aug", "util_jul"],
    *["avg_pay_ratio", "pay_ratio_sep", "pay_ratio_aug"],
    *[
        "avg_bill_amt",
        "avg_paid_amt",
        "total_paid",
        "total_billed",
        "bill_trend",
        "log_credit_limit",
    ],
    *["sex", "education", "marriage", "age", "pay_sep", "pay_aug", "pay_jul"],
    *AGE_GROUPS,
]


def with_repayment_features(accounts: DataFrame) -> DataFrame:
    """Add delinquency frequency, severity and trend features."""
    return accounts.withColumns(
        {
            "n_late_payments": count_late_months(),
            "max_delay": greatest(*STATUS_COLUMNS),
            "avg_delay": row_mean(STATUS_COLUMNS),
            "paid_duly_last": expr("if(pay_sep <= 0, 1, 0)"),
            "delay_trend": expr("pay_sep - pay_apr"),
        }
    )


def with_utilisation_features(accounts: DataFrame) -> DataFrame:
    """Add monthly, mean and maximum credit utilisation; null where the credit limit is zero or missing."""
    ratios = {
        name: try_divide(bill, "credit_limit")
        for name, bill in zip(UTILISATION_COLUMNS, BILL_COLUMNS)
    }
    clipped = {name: clip(name, *RATIO_RANGE) for name in UTILISATION_COLUMNS}
    summary = {
        "avg_utilisation": row_mean(UTILISATION_COLUMNS),
        "max_utilisation": greatest(*UTILISATION_COLUMNS),
    }
    return accounts.withColumns(ratios).withColumns(clipped).withColumns(summary)


def with_pay_ratio_features(accounts: DataFrame) -> DataFrame:
    """Add monthly payment-to-bill ratios and their mean; a ratio is 0 where there was no bill."""
    ratios = {
        name: clip_or_low(f"try_divide({paid}, {bill})", *RATIO_RANGE)
        for name, paid, bill in zip(PAY_RATIO_COLUMNS, PAYMENT_COLUMNS, BILL_COLUMNS)
    }
    return accounts.withColumns(ratios).withColumn(
        "avg_pay_ratio", row_mean(PAY_RATIO_COLUMNS)
    )


def with_size_features(accounts: DataFrame) -> DataFrame:
    """Add bill and payment aggregates and the log-transformed credit limit."""
    return accounts.withColumns(
        {
            "avg_bill_amt": row_mean(BILL_COLUMNS),
            "avg_paid_amt": row_mean(PAYMENT_COLUMNS),
            "total_paid": row_sum(PAYMENT_COLUMNS),
            "total_billed": row_sum(BILL_COLUMNS),
            "bill_trend": expr("bill_sep - bill_apr"),
            "log_credit_limit": log1p("credit_limit"),
        }
    )


def with_age_groups(accounts: DataFrame) -> DataFrame:
    """One-hot encode the age group; all indicators are 0 for a missing or out-of-range age."""
    return accounts.withColumns(
        {name: in_bin("age", *bounds) for name, bounds in AGE_GROUPS.items()}
    )


def with_features(accounts: DataFrame) -> DataFrame:
    """Add all 30 derived features."""
    return (
        accounts.transform(with_repayment_features)
        .transform(with_utilisation_features)
        .transform(with_pay_ratio_features)
        .transform(with_size_features)
        .transform(with_age_groups)
    )
