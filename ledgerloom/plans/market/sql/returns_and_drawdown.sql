-- uses: traded_bars
SELECT ticker, bar_date, close,
       (close / lag(close) OVER history - 1) * 100 AS daily_return,
       (close / max(close) OVER history - 1) * 100 AS drawdown
FROM traded_bars
WINDOW history AS (PARTITION BY ticker ORDER BY bar_date)
