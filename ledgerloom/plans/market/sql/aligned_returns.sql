-- uses: price_panel
WITH filled AS (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY bar_date) AS price FROM price_panel
), changed AS (
    SELECT market, ticker, bar_date, price / lag(price) OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS ret
    FROM filled
)
SELECT * FROM changed QUALIFY bool_and(ret IS NOT NULL) OVER (PARTITION BY market, bar_date)
