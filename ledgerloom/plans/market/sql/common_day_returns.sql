-- uses: price_panel
SELECT *
FROM (
    SELECT market, ticker, bar_date, close / lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS ret
    FROM price_panel
)
QUALIFY bool_and(ret IS NOT NULL) OVER (PARTITION BY market, bar_date)
