-- uses: sales_clean
WITH RECURSIVE bought AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, txn_date) AS basket, item
    FROM sales_clean
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND item IS NOT NULL
), shares AS (
    SELECT *, max(basket) OVER () AS n, count(*) OVER (PARTITION BY item) / max(basket) OVER () AS own_support
    FROM bought
), contained AS (
    SELECT basket, n, [item] AS members, own_support AS by_chance, count(*) OVER (PARTITION BY item) AS n_baskets
    FROM shares
    UNION ALL
    SELECT basket, smaller.n, list_append(members, item), by_chance * own_support,
           count(*) OVER (PARTITION BY members, item)
    FROM contained AS smaller JOIN shares USING (basket)
    WHERE item > members[-1] AND n_baskets >= 5 AND n_baskets * 500 >= smaller.n
)
SELECT DISTINCT array_to_string(members, ' | ') AS items, len(members)::INT AS n_items, n_baskets,
       n_baskets / n AS support, n_baskets / n / by_chance AS lift
FROM contained
WHERE n_baskets >= 5 AND n_baskets * 500 >= n
