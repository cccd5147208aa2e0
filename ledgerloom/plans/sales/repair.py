"""Impute missing values in typed sales rows from other rows and from ``quantity * unit_price = total``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    when,
)

from ledgerloom.operators.cleaning import resolve_unique_values
from ledgerloom.operators.joins import join_lookup
from ledgerloom.plans.sales.export import PLACEHOLDERS
from ledgerloom.sources.workspace import checkpoint, size_in_bytes


def has_valid_item_name() -> Column:
    """Return a predicate that is true when ``item`` is neither null nor a placeholder. It never evaluates to null."""
    return isnotnull("item") & ~col("item").isin(PLACEHOLDERS)


class MenuLookup:
    """Item-to-price and price-to-item lookup tables inferred from the sales data.

    A single scan reduces the sales to their distinct items and prices. Both lookups are derived from that
    small table, so its measured size is an upper bound on theirs.
    """

    def __init__(self, sales: DataFrame):
        distinct_prices = checkpoint(
            _with_implied_price(sales)
            .select("item", "unit_price", "implied_price")
            .distinct()
        )
        self._n_bytes = size_in_bytes(distinct_prices)
        self.price_by_item = resolve_unique_values(
            distinct_prices, "item", "unit_price"
        )
        self.item_by_price = resolve_unique_values(
            self._fill_prices(distinct_prices).filter(has_valid_item_name()),
            "unit_price",
            "item",
        )

    def _fill_prices(self, df: DataFrame) -> DataFrame:
        with_prices = join_lookup(df, self.price_by_item, ["item"], self._n_bytes)
        return with_prices.withColumn(
            "unit_price", coalesce("unit_price", "sole_unit_price", "implied_price")
        )

    def _filled(self, sales: DataFrame) -> DataFrame:
        with_prices = self._fill_prices(_with_implied_price(sales))
        is_valid_item = has_valid_item_name()
        return join_lookup(
            with_prices, self.item_by_price, ["unit_price"], self._n_bytes
        ).withColumns(
            {
                "item": when(is_valid_item, col("item")).otherwise(col("sole_item")),
                "ambiguous": ~is_valid_item & expr("many_item IS TRUE"),
                "total": expr("coalesce(total, quantity * unit_price)"),
                "quantity": expr(
                    "coalesce(quantity, try_cast(rint(try_divide(total, unit_price)) AS bigint))"
                ),
            }
        )

    def repair(self, sales: DataFrame) -> DataFrame:
        """Impute prices, then items, totals and quantities, and add data quality flags.

        A missing price is looked up by item if the item has exactly one known price, and is otherwise derived from
        total and quantity. A missing item is looked up by price if exactly one item matches; ``ambiguous`` flags rows
        where several do. ``mismatch`` flags rows where ``total`` differs from ``quantity * unit_price`` after
        rounding to cents. No rows are dropped.
        """
        mismatch_sql = "(rint(total * 100) != rint(quantity * unit_price * 100)) IS TRUE AS mismatch"
        return self._filled(sales).selectExpr(*sales.columns, "ambiguous", mismatch_sql)

    def repair_log(self, sales: DataFrame) -> DataFrame:
        """Return one row per missing value, with its ``field``, the repair ``outcome`` and the imputed ``amount``.

        ``txn_id`` and ``item`` come from the repaired row, and duplicate rows are logged once per occurrence.
        Complete rows are filtered out before the lookup joins.
        """
        amount_cols = ["unit_price", "total", "quantity"]
        missing_checks = {"item": ~has_valid_item_name()} | {
            name: isnull(name) for name in amount_cols
        }
        missing_fields = array_compact(
            array(
                *(when(is_missing, name) for name, is_missing in missing_checks.items())
            )
        )
        incomplete = sales.select(
            "txn_id", *missing_checks, explode(missing_fields).alias("field")
        )
        amount = coalesce(
            *(
                when(col("field") == name, col(name).cast("double"))
                for name in amount_cols
            )
        )
        outcome_sql = """
            CASE WHEN field = 'item' AND item IS NOT NULL THEN 'only item at the price'
                 WHEN field = 'item' AND ambiguous THEN 'several items at the price'
                 WHEN amount IS NULL THEN 'left open'
                 WHEN field = 'total' THEN 'quantity * price'
                 WHEN field = 'quantity' THEN 'total / price'
                 WHEN sole_unit_price IS NOT NULL THEN 'only price of the item'
                 ELSE 'total / quantity'
            END AS outcome"""
        imputed = self._filled(incomplete).withColumn("amount", amount)
        return imputed.selectExpr("txn_id", "item", "field", outcome_sql, "amount")


def _with_implied_price(sales: DataFrame) -> DataFrame:
    return sales.withColumn(
        "implied_price",
        expr("if(unit_price IS NULL, try_divide(total, quantity), NULL)"),
    )


def repair_sales(sales: DataFrame) -> DataFrame:
    """Repair typed sales using menu lookups inferred from the same data."""
    return MenuLookup(sales).repair(sales)


def repair_log(sales: DataFrame) -> DataFrame:
    """Return an audit log of how ``repair_sales`` handles each missing value."""
    return MenuLookup(sales).repair_log(sales)


def row_weight_sql(sales: DataFrame) -> str:
    """Return SQL for the number of source rows each row represents: ``n_copies`` if pre-aggregated, otherwise 1."""
    return "n_copies" if "n_copies" in sales.columns else "1"


def data_quality_aggregates(sales: DataFrame) -> list[Column]:
    """Return aggregates that count total rows, remaining nulls and flagged rows in repaired ``sales``."""
    conditions = {
        "n_rows": "true",
        "missing_prices": "unit_price IS NULL",
        "missing_totals": "total IS NULL",
        "missing_quantities": "quantity IS NULL",
        "ambiguous_rows": "ambiguous",
        "mismatched_rows": "mismatch",
    }
    return [
        expr(f"coalesce(sum(if({condition}, {row_weight_sql(sales)}, 0)), 0) AS {name}")
        for name, condition in conditions.items()
    ]


def repair_summary(sales: DataFrame) -> DataFrame:
    """Return one row with post-repair data quality counts, prices shared by several items and prices unique to one."""
    menu = MenuLookup(sales)
    prices = menu.item_by_price.selectExpr(
        """
        struct(sort_array(collect_list(unit_price) FILTER (WHERE many_item)) AS shared_prices,
               sort_array(collect_list(unit_price) FILTER (WHERE NOT many_item)) AS unique_prices)"""
    )
    quality_counts = menu.repair(sales).agg(*data_quality_aggregates(sales))
    return quality_counts.withColumn("prices", prices.scalar()).select(
        *quality_counts.columns, "prices.*"
    )


def item_prices(sales: DataFrame) -> DataFrame:
    """Return each item-price pair before repair, with its row count, prices per item and items per price."""
    pairs = checkpoint(
        sales.dropna(subset=["item"])
        .groupBy("item", "unit_price")
        .agg(count("*").alias("n_rows"))
    )
    n_bytes = size_in_bytes(pairs)
    prices_per_item = pairs.groupBy("item").agg(
        count("unit_price").alias("prices_of_item")
    )
    priced_pairs = pairs.dropna(subset=["unit_price"])
    items_per_price = priced_pairs.groupBy("unit_price").agg(
        count_if(has_valid_item_name()).alias("items_at_price")
    )
    with_price_counts = join_lookup(pairs, prices_per_item, ["item"], n_bytes)
    return join_lookup(with_price_counts, items_per_price, ["unit_price"], n_bytes)
