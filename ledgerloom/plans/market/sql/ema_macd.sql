-- uses: traded_bars
WITH prefixes AS (
    SELECT ticker, bar_date, list(close) OVER (PARTITION BY ticker ORDER BY bar_date) AS closes FROM traded_bars
), averages AS (
    SELECT ticker, bar_date,
           list_reduce(closes, lambda mean, x: mean + (x - mean) * 2 / 22) AS ema_21,
           list_reduce(closes, lambda mean, x: mean + (x - mean) * 2 / 13)
               - list_reduce(closes, lambda mean, x: mean + (x - mean) * 2 / 27) AS macd
    FROM prefixes
)
SELECT *, macd - macd_signal AS macd_histogram
FROM (
    SELECT *, list_reduce(list(macd) OVER (PARTITION BY ticker ORDER BY bar_date),
                          lambda mean, x: mean + (x - mean) * 2 / 10) AS macd_signal
    FROM averages
)
