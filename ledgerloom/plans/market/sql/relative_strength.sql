-- uses: traded_bars
SELECT ticker, bar_date,
       CASE WHEN count(change) OVER last_14 = 14
            THEN 100 - 100 / (1 + avg(greatest(change, 0)) OVER last_14
                                  / nullif(avg(greatest(-change, 0)) OVER last_14, 0))
       END AS rsi
FROM (SELECT *, close - lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) AS change FROM traded_bars)
WINDOW last_14 AS (PARTITION BY ticker ORDER BY bar_date ROWS 13 PRECEDING)
