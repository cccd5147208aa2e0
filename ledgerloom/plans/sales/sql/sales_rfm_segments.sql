-- uses: sales_clean
WITH customers AS (
    SELECT customer_id, (max(max(txn_date)) OVER () - max(txn_date))::INT AS recency_days,
           count(DISTINCT txn_date) AS frequency, round(coalesce(sum(total::DECIMAL(38, 8)), 0), 2)::DOUBLE AS monetary
    FROM sales_clean
    WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY customer_id
), scored AS (
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM customers
)
SELECT *, concat(r_score, f_score, m_score) AS segment FROM scored
