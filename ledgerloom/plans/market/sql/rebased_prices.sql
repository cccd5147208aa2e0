-- uses: price_panel
SELECT market, ticker, bar_date, 100 * close / first(close) OVER (PARTITION BY ticker ORDER BY bar_date) AS rebased
FROM (SELECT * FROM price_panel QUALIFY bool_and(close IS NOT NULL) OVER (PARTITION BY market, bar_date))
