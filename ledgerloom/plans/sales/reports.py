"""Reports over repaired sales. Rows with a null grouping key are excluded, and a sum over no values is 0."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    trunc,
    unix_date,
    when,
)

from ledgerloom.functions.numeric import money_sum, sum_or_zero, decimal_sum
from ledgerloom.operators.itemsets import find_frequent_itemsets
from ledgerloom.operators.monthly import monthly_trend, resample_monthly
from ledgerloom.operators.ordered import with_rank
from ledgerloom.operators.quantiles import with_quantile_buckets
from ledgerloom.plans.sales.repair import row_weight_sql
from ledgerloom.sources.workspace import checkpoint

# Allowed payment methods and order locations. Any other value in these columns is invalid point-of-sale data.
PAYMENT_METHODS = ["Digital Wallet", "Credit Card", "Cash"]
LOCATIONS = ["In-store", "Takeaway"]


def item_ranking(sales: DataFrame) -> DataFrame:
    """Return each item's total quantity and revenue, and its rank by each. ``sales`` may be pre-aggregated.

    A quantity that overflows 64 bits, which only happens with dirty data, is ranked by its actual value but
    returned as null.
    """
    by_item = sales.withColumn(
        "total", expr(f"total * {row_weight_sql(sales)}")
    ).groupBy("item")
    totals = by_item.agg(
        decimal_sum("quantity", row_weight_sql(sales)).alias("quantity"),
        money_sum("total").alias("revenue"),
    )
    ranked = with_rank(
        checkpoint(totals).dropna(subset=["item"]), "quantity", "quantity_rank"
    )
    return with_rank(ranked, "revenue", "revenue_rank").withColumn(
        "quantity", col("quantity").try_cast("long")
    )


def forecast_revenue_trend(sales: DataFrame, date_col: str = "txn_date") -> DataFrame:
    """Fit a linear trend to each item's monthly revenue and forecast the next month. ``sales`` may be pre-aggregated."""
    return monthly_trend(
        sales.withColumn("revenue", expr(f"total * {row_weight_sql(sales)}")),
        "item",
        date_col,
        "revenue",
    )


def average_transaction_value(sales: DataFrame) -> DataFrame:
    """Sum ``total`` per transaction and return the mean. A transaction with only null totals counts as 0."""
    transactions = sales.groupBy("txn_id").agg(
        count("*").alias("n"), sum_or_zero("total").alias("value")
    )
    return transactions.dropna(subset=["txn_id"]).selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "count(1) AS n_transactions",
        "avg(value) AS avg_value",
    )


def dashboard(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return best sellers, monthly revenue, payment counts and revenue by location as ``(panel, label, value)``.

    All four panels are derived from grouping-set subtotals, so the sales are scanned only once.
    """
    dimensions = ["item", "month", "payment_method", "location"]
    with_dimensions = sales.withColumns(
        {
            "month": trunc("txn_date", "month"),
            "payment_method": when(
                col("payment_method").isin(PAYMENT_METHODS), col("payment_method")
            ),
            "location": when(col("location").isin(LOCATIONS), col("location")),
        }
    )
    subtotals = checkpoint(
        with_dimensions.groupingSets([[name] for name in dimensions], *dimensions).agg(
            sum_or_zero(col("quantity").cast("double")).alias("quantity"),
            sum_or_zero("total").alias("revenue"),
            count("*").alias("n"),
        )
    )
    best_sellers = (
        subtotals.dropna(subset=["item"]).orderBy(desc("quantity"), "item").limit(top_n)
    )
    panels = [
        _build_panel("top_items", best_sellers, "item", "quantity"),
        _build_panel(
            "monthly_revenue",
            resample_monthly(subtotals, "month", "revenue"),
            "month_end",
            "revenue",
        ),
        _build_panel("payment_counts", subtotals, "payment_method", "n"),
        _build_panel("location_revenue", subtotals, "location", "revenue"),
    ]
    return reduce(DataFrame.union, panels)


def _build_panel(name: str, df: DataFrame, label_col: str, value_col: str) -> DataFrame:
    labelled = df.dropna(subset=[label_col])
    return labelled.selectExpr(
        f"'{name}' AS panel",
        f"string({label_col}) AS label",
        f"double({value_col}) AS value",
    )


def frequent_baskets(
    sales: DataFrame, min_support: Fraction = Fraction("0.002"), min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets, treating each identified customer's purchases on one day as a basket."""
    purchases = sales.filter("customer_id IS NOT NULL").dropna(
        subset=["txn_date", "item"]
    )
    baskets = purchases.groupBy("customer_id", "txn_date").agg(
        collect_set("item").alias("items")
    )
    return find_frequent_itemsets(baskets, min_support, min_baskets).selectExpr(
        "array_join(items, ' | ') AS items",
        "size(items) AS n_items",
        "n_baskets",
        "support",
        "lift",
    )


def rfm_segments(sales: DataFrame) -> DataFrame:
    """Score each identified customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    visits = sales.filter("customer_id IS NOT NULL AND txn_date IS NOT NULL")
    customers = checkpoint(
        visits.groupBy("customer_id").agg(
            F.max("txn_date").alias("last_visit"),
            count_distinct("txn_date").alias("frequency"),
            money_sum("total").alias("monetary"),
        )
    )
    measures = {
        "r_score": unix_date("last_visit"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    latest_date = customers.select(F.max("last_visit")).scalar()
    return with_quantile_buckets(customers, measures, tiles=5).select(
        "customer_id",
        datediff(latest_date, "last_visit").alias("recency_days"),
        "frequency",
        "monetary",
        *measures,
        concat(*(col(score).cast("string") for score in measures)).alias("segment"),
    )
