-- uses: sales_priced, sales_price_owners
WITH filled AS (
    SELECT * REPLACE (CASE WHEN is_named THEN item WHEN n_items = 1 THEN an_item END AS item),
           quantity * unit_price AS implied_total,
           TRY_CAST(round_even(total / nullif(unit_price, 0), 0) AS BIGINT) AS implied_quantity
    FROM sales_priced
    LEFT JOIN sales_price_owners USING (unit_price)
)
SELECT txn_id, item, 'unit_price' AS field,
       CASE WHEN only_price IS NOT NULL THEN 'only price of the item'
            WHEN unit_price IS NOT NULL THEN 'total / quantity' ELSE 'left open' END AS outcome,
       unit_price AS amount
FROM filled WHERE lacked_price
UNION ALL
SELECT txn_id, item, 'item',
       CASE WHEN n_items = 1 THEN 'only item at the price'
            WHEN n_items > 1 THEN 'several items at the price' ELSE 'left open' END, NULL
FROM filled WHERE NOT is_named
UNION ALL
SELECT txn_id, item, 'total', if(implied_total IS NULL, 'left open', 'quantity * price'), implied_total
FROM filled WHERE total IS NULL
UNION ALL
SELECT txn_id, item, 'quantity', if(implied_quantity IS NULL, 'left open', 'total / price'), implied_quantity
FROM filled WHERE quantity IS NULL
