-- Till rows once their prices are filled in.
-- uses: sales_csv_load
SELECT sales.* REPLACE (coalesce(unit_price, only_price, total / nullif(quantity, 0)) AS unit_price),
       coalesce(item NOT IN ('ERROR', 'UNKNOWN'), false) AS is_named,
       sales.unit_price IS NULL AS lacked_price, only_price
FROM sales_csv_load AS sales
LEFT JOIN (
    SELECT item, min(unit_price) AS only_price FROM sales_csv_load GROUP BY item HAVING count(DISTINCT unit_price) = 1
) USING (item)
