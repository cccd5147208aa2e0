-- How many named items sell at each price.
-- uses: sales_priced
SELECT unit_price, count(DISTINCT item) AS n_items, min(item) AS an_item
FROM sales_priced
WHERE is_named AND unit_price IS NOT NULL
GROUP BY unit_price
