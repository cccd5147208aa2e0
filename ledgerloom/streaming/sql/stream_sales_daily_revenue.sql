-- uses: sales_parsed
SELECT txn_date, if(item IN ('ERROR', 'UNKNOWN'), NULL, item) AS item, count(*) AS n_rows,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       round(coalesce(sum(coalesce(total, quantity * unit_price)::DECIMAL(38, 8)), 0), 2)::DOUBLE AS revenue
FROM sales_parsed
WHERE copy_no = 1 AND txn_date IS NOT NULL
GROUP BY 1, 2
