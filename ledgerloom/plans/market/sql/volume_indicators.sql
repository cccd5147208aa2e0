-- uses: traded_bars
SELECT ticker, bar_date,
       CASE WHEN volume IS NOT NULL
            THEN sum(CASE WHEN close > previous THEN volume WHEN close < previous THEN -volume ELSE 0 END)
                 OVER (PARTITION BY ticker ORDER BY bar_date)
       END AS obv,
       CASE WHEN count(volume) OVER last_20 = 20 THEN avg(volume) OVER last_20 END AS vol_sma20,
       volume / nullif(vol_sma20, 0) AS vol_ratio
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) AS previous FROM traded_bars)
WINDOW last_20 AS (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING)
