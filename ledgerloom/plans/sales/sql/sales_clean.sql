-- uses: sales_priced, sales_price_owners
SELECT *, coalesce(round_even(total * 100, 0) <> round_even(quantity * unit_price * 100, 0), false) AS mismatch
FROM (
    SELECT txn_id,
           CASE WHEN is_named THEN item WHEN n_items = 1 THEN an_item END AS item,
           coalesce(quantity, TRY_CAST(round_even(total / nullif(unit_price, 0), 0) AS BIGINT)) AS quantity,
           unit_price,
           coalesce(total, sales_priced.quantity * unit_price) AS total,
           payment_method, location, txn_date, customer_id,
           NOT is_named AND coalesce(n_items, 0) > 1 AS ambiguous
    FROM sales_priced
    LEFT JOIN sales_price_owners USING (unit_price)
)
