-- uses: sales_clean, sales_price_owners
SELECT count(*) AS n_rows,
       count(*) - count(unit_price) AS missing_prices,
       count(*) - count(total) AS missing_totals,
       count(*) - count(quantity) AS missing_quantities,
       count(*) FILTER (ambiguous) AS ambiguous_rows,
       count(*) FILTER (mismatch) AS mismatched_rows,
       (SELECT coalesce(list_sort(list(unit_price)), []) FROM sales_price_owners WHERE n_items > 1) AS shared_prices,
       (SELECT coalesce(list_sort(list(unit_price)), []) FROM sales_price_owners WHERE n_items = 1) AS unique_prices
FROM sales_clean
