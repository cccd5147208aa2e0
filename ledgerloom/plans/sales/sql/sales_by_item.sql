-- uses: sales_clean
SELECT *, rank() OVER (ORDER BY quantity DESC) AS quantity_rank, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (
    SELECT item, coalesce(sum(quantity), 0)::BIGINT AS quantity,
           round(coalesce(sum(total::DECIMAL(38, 8)), 0), 2)::DOUBLE AS revenue
    FROM sales_clean
    WHERE item IS NOT NULL
    GROUP BY item
)
