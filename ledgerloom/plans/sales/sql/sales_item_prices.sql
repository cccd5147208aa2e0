-- uses: sales_csv_load
SELECT *, count(unit_price) OVER (PARTITION BY item) AS prices_of_item,
       CASE WHEN unit_price IS NOT NULL
            THEN count(*) FILTER (item NOT IN ('ERROR', 'UNKNOWN')) OVER (PARTITION BY unit_price) END AS items_at_price
FROM (SELECT item, unit_price, count(*) AS n_rows FROM sales_csv_load WHERE item IS NOT NULL GROUP BY ALL)
