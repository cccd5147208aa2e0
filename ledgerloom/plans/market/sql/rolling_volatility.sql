-- uses: aligned_returns
SELECT *, avg(volatility) OVER (PARTITION BY ticker) AS mean_volatility
FROM (
    SELECT market, ticker, bar_date,
           CASE WHEN count(*) OVER last_30 = 30 THEN stddev_samp(ret) OVER last_30 * 100 * sqrt(252) END AS volatility
    FROM aligned_returns
    WINDOW last_30 AS (PARTITION BY ticker ORDER BY bar_date ROWS 29 PRECEDING)
)
