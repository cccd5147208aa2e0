-- uses: sales_clean
WITH months AS (
    SELECT last_day(unnest(generate_series(
               date_trunc('month', min(txn_date)), max(txn_date)::TIMESTAMP, INTERVAL 1 MONTH))) AS month_end
    FROM sales_clean
)
(SELECT 'top_items' AS panel, item AS label, coalesce(sum(quantity), 0)::DOUBLE AS value
 FROM sales_clean WHERE item IS NOT NULL GROUP BY item ORDER BY value DESC, label LIMIT 5)
UNION ALL
SELECT 'monthly_revenue', month_end::TEXT, coalesce(sum(total), 0)
FROM months LEFT JOIN sales_clean ON last_day(txn_date) = month_end GROUP BY month_end
UNION ALL
SELECT 'payment_counts', payment_method, count(*)
FROM sales_clean WHERE payment_method IN ('Digital Wallet', 'Credit Card', 'Cash') GROUP BY payment_method
UNION ALL
SELECT 'location_revenue', location, coalesce(sum(total), 0)
FROM sales_clean WHERE location IN ('In-store', 'Takeaway') GROUP BY location
