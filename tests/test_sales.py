from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, expr

from ledgerloom.plans.sales import jobs, queries
from ledgerloom.plans.sales.export import estimate_distinct_counts, parse_export
from ledgerloom.plans.sales.repair import repair_sales
from tests.building import column, make_df, write_source_table, collect_sorted_tuples

HEADER = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date,Card\n"


def run_repair(spark, *sales):
    """Repair ``(item, quantity, unit_price, total)`` rows and return them in the same order."""
    raw_df = make_df(
        spark,
        "cafe_transactions",
        [(f"TXN_{index}", *sale) for index, sale in enumerate(sales)],
    )
    return sorted(repair_sales(parse_export(raw_df)).collect())


def test_item_is_imputed_only_from_unambiguous_price(spark):
    known_item_sales = [
        ("A", "1", "2", "2"),
        ("B", "1", "3", "3"),
        ("C", "1", "3", "3"),
    ]
    rows = run_repair(
        spark,
        *known_item_sales,
        ("ERROR", "1", "2", "2"),
        ("UNKNOWN", "1", "3", "3"),
        (None, "1", "9", "9"),
    )
    assert [(row.item, row.ambiguous) for row in rows[3:]] == [
        ("A", False),
        (None, True),
        (None, False),
    ]


def test_prefers_menu_price_to_implied_price_unless_item_has_multiple_prices(spark):
    single_price_sales = [("A", "1", "2", "2"), ("A", "2", None, "9")]
    rows = run_repair(
        spark,
        *single_price_sales,
        ("B", "1", "3", "3"),
        ("B", "1", "4", "4"),
        ("B", "2", "", "9"),
    )
    assert [(rows[index].unit_price, rows[index].mismatch) for index in (1, 4)] == [
        (2.0, True),
        (4.5, False),
    ]


def test_quantities_round_half_to_even_and_never_overflow(spark):
    tiny_price = "0." + "0" * 20 + "1"
    amounts = [("2", "5"), ("2", "7"), ("0", "5"), (tiny_price, "5")]
    rows = run_repair(spark, *((None, None, price, total) for price, total in amounts))
    assert [row.quantity for row in rows] == [2, 4, None, None]


def test_cleaning_job_reports_metrics_and_overwrites_export(spark, tmp_path):
    csv_path = tmp_path / "till.csv"
    csv_path.write_text(
        HEADER
        + "TXN_1,Tea,2,1.5,ERROR,Cash,Takeaway,2024-01-05,7\nTXN_1,Pie,,,,,,,none\n"
    )
    first_run = jobs.clean_sales(spark, str(csv_path), str(tmp_path / "out"))
    assert column(first_run.rows, "total", "item") == [None, 3.0]
    assert {
        "n_rows": 2,
        "missing_prices": 1,
        "mismatched_rows": 0,
        "ids_unique": False,
    }.items() <= first_run.report.items()

    csv_path.write_text(HEADER + "TXN_2,Tea,1,1.5,1.5,Cash,Takeaway,2024-01-06,\n")
    second_run = jobs.clean_sales(spark, str(csv_path), str(tmp_path / "out"))
    assert second_run.report["ids_unique"]
    (output_file,) = Path(second_run.report["folder"]).glob("*.csv")
    assert output_file.read_text().splitlines() == [
        ",".join(second_run.rows.columns),
        "2,Tea,1,1.5,1.5,Cash,Takeaway,2024-01-06,,false,false",
    ]


def test_cleaning_job_counts_unresolved_issues_and_keeps_session_usable_for_ml(
    spark, tmp_path
):
    sales = [
        "1,Tea,2,1.5,9",
        "1,Jam,1,1.5,1.5",
        "2,ERROR,1,1.5,1.5",
        "2,Pie,,,",
        "3,Pie,4,,",
        "x,Tea,,,",
        "y,Tea,1,,",
    ]
    (tmp_path / "till.csv").write_text(
        HEADER + "".join(f"TXN_{sale},,,,\n" for sale in sales)
    )
    session = spark.newSession()
    report = jobs.clean_sales(
        session, str(tmp_path / "till.csv"), str(tmp_path / "out")
    ).report
    assert report == {
        **{
            "n_rows": 7,
            "missing_prices": 2,
            "missing_totals": 3,
            "missing_quantities": 2,
        },
        **{
            "ambiguous_rows": 1,
            "mismatched_rows": 1,
            "repeated_ids": 2,
            "ids_unique": False,
        },
        "folder": report["folder"],
    }
    train_df = session.range(8).select(
        expr("int(id > 3) AS label"), array_to_vector(array("id")).alias("features")
    )
    assert (
        LogisticRegression(maxIter=5)
        .fit(train_df)
        .transform(train_df)
        .filter("prediction = label")
        .count()
        == 8
    )


def test_empty_export_reports_zero_rows(spark, tmp_path):
    (tmp_path / "till.csv").write_text(HEADER)
    report = jobs.clean_sales(
        spark, str(tmp_path / "till.csv"), str(tmp_path / "out")
    ).report
    assert (report["n_rows"], report["missing_prices"], report["ids_unique"]) == (
        0,
        0,
        True,
    )


def test_dashboard_job_stores_four_panels(spark, tmp_path):
    (tmp_path / "till.csv").write_text(
        HEADER + "TXN_1,Tea,2,1.5,,Cash,Takeaway,2024-02-05,\n"
    )
    assert collect_sorted_tuples(
        jobs.build_dashboard(
            spark, str(tmp_path / "till.csv"), str(tmp_path / "out")
        ).rows
    ) == [
        ("location_revenue", "Takeaway", 3.0),
        ("monthly_revenue", "2024-02-29", 3.0),
        ("payment_counts", "Cash", 1.0),
        ("top_items", "Tea", 2.0),
    ]


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    raw_df = spark.range(60_000).selectExpr(
        "string(id) AS txn_id",
        "if(id % 3 = 0, NULL, 'Tea') AS item",
        "if(id % 3 = 0, NULL, id % 901) AS customer_id",
    )
    baseline = collect_sorted_tuples(estimate_distinct_counts(raw_df))
    with_duplicates = collect_sorted_tuples(
        estimate_distinct_counts(raw_df.union(raw_df).repartition(3))
    )
    assert [row[:2] for row in baseline] == [("Tea", 40_000), (None, 20_000)]
    assert [row[2:] for row in baseline] == [
        pytest.approx((40_000, 901), 0.05),
        pytest.approx((20_000, 0), 0.05),
    ]
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in baseline]


def test_reports_handle_int64_overflow_of_implied_quantities(spark, tmp_path):
    overflow_row = ("TXN_1", "Dust", None, "0.0001", "900000000000000")
    data_dir = write_source_table(
        tmp_path,
        "cafe_transactions",
        [overflow_row, overflow_row, ("TXN_2", "Tea", "2", "1.5", "3")],
    )
    assert collect_sorted_tuples(queries.sales_by_item(spark, data_dir)) == [
        ("Dust", None, 1.8e15, 1, 1),
        ("Tea", 2, 3.0, 2, 2),
    ]
    panels_df = queries.sales_dashboard(spark, data_dir)
    assert collect_sorted_tuples(panels_df) == [
        ("top_items", "Dust", 1.8e19),
        ("top_items", "Tea", 2.0),
    ]


def test_audit_reports_imputation_rule_for_each_missing_value(spark, tmp_path):
    complete = ["Tea,1,2,2", "Pie,1,3,3", "Bun,1,3,3", "Bun,1,4,4"]
    incomplete = ["Tea,2,,", "Bun,2,ERROR,8", "UNKNOWN,,2,6", ",1,3,3", "ERROR,0,,5"]
    csv_path = tmp_path / "till.csv"
    csv_path.write_text(
        HEADER
        + "".join(
            f"TXN_{n},{sale},,,,\n" for n, sale in enumerate(complete + incomplete)
        )
    )
    audit = jobs.audit_sales(spark, str(csv_path), str(tmp_path / "out"))
    assert collect_sorted_tuples(audit.rows) == [
        (4, "Tea", "total", "quantity * price", 4.0),
        (4, "Tea", "unit_price", "only price of the item", 2.0),
        (5, "Bun", "unit_price", "total / quantity", 4.0),
        (6, "Tea", "item", "only item at the price", None),
        (6, "Tea", "quantity", "total / price", 3.0),
        (7, None, "item", "several items at the price", None),
        (8, None, "item", "left open", None),
        (8, None, "unit_price", "left open", None),
    ]
    assert audit.report["outcomes"]["total"] == {"quantity * price": 1}
