"""Customer-facing reason codes that explain why the logistic model rates an account as riskier than average."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from ledgerloom.functions.numeric import sigmoid
from ledgerloom.plans.credit.accounts import STATUS_COLUMNS
from ledgerloom.plans.credit.features import (
    AGE_GROUPS,
    PAY_RATIO_COLUMNS,
    UTILISATION_COLUMNS,
)
from ledgerloom.plans.credit.models import DefaultModel, get_logistic_weights

# Maps each reason code to the model features it aggregates. Features within a group are correlated, so their
# coefficients can offset each other and only their combined contribution is interpretable.
REASON_FEATURES = {
    "late payments": [
        "n_late_payments",
        "max_delay",
        "avg_delay",
        "paid_duly_last",
        "delay_trend",
        *STATUS_COLUMNS[:3],
    ],
    "use of the limit": [
        "avg_utilisation",
        "max_utilisation",
        *UTILISATION_COLUMNS[:3],
    ],
    "share of bills paid": ["avg_pay_ratio", *PAY_RATIO_COLUMNS[:2]],
    "amounts billed": ["avg_bill_amt", "total_billed", "bill_trend"],
    "amounts paid": ["avg_paid_amt", "total_paid"],
    "credit limit": ["log_credit_limit"],
    "personal details": ["sex", "education", "marriage", "age", *AGE_GROUPS],
}


def compute_reason_codes(
    model: DefaultModel, accounts: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` reason codes by log-odds contribution for each account with features, without a shuffle.

    ``contribution`` is relative to the training set mean, so missing values contribute zero. Only reasons that
    increase risk are returned; an account with none gets one row with null place, reason and contribution.
    """
    if model.kind != "logistic":
        raise ValueError(f"reason codes need a logistic model, not a {model.kind} one")
    weights, intercept = get_logistic_weights(model.classifier)
    indexed_weights = enumerate(zip(model.scaler.features, weights.tolist()))
    terms = {
        feature: f"scaled[{index}] * double('{weight}')"
        for index, (feature, weight) in indexed_weights
    }
    contributions = [
        struct(
            expr(" + ".join(terms[name] for name in features)).alias("contribution"),
            lit(reason).alias("reason"),
        )
        for reason, features in REASON_FEATURES.items()
    ]
    scaled = accounts.select("id", model.scaler.scaled().alias("scaled"))
    ranked = scaled.select(
        "id", sort_array(array(*contributions), asc=False).alias("parts")
    )
    margin = aggregate("parts", lit(intercept), lambda acc, x: acc + x.contribution)
    adverse_reasons = F.slice(F.filter("parts", lambda x: x.contribution > 0), 1, k)
    exploded = ranked.select(
        "id", sigmoid(margin).alias("probability"), posexplode_outer(adverse_reasons)
    )
    return exploded.selectExpr(
        "id", "probability", "pos + 1 AS place", "col.reason", "col.contribution"
    )
