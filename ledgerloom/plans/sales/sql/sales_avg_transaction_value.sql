-- uses: sales_clean
SELECT count(*) AS n_rows, count(DISTINCT txn_id) AS n_transactions,
       coalesce(sum(total), 0) / nullif(count(DISTINCT txn_id), 0) AS avg_value
FROM sales_clean
WHERE txn_id IS NOT NULL
