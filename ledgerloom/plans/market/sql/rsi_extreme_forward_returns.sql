-- uses: traded_bars, relative_strength
SELECT ticker, zone, count(*) AS n, median(later) AS median_return,
       avg((later < 0)::INT) AS share_negative, avg((later > 0)::INT) AS share_positive
FROM (
    SELECT ticker, CASE WHEN rsi > 80 THEN 'overbought' WHEN rsi < 25 THEN 'oversold' END AS zone,
           (lead(close, 30) OVER (PARTITION BY ticker ORDER BY bar_date) / close - 1) * 100 AS later
    FROM traded_bars JOIN relative_strength USING (ticker, bar_date)
)
WHERE zone IS NOT NULL AND later IS NOT NULL
GROUP BY ALL
