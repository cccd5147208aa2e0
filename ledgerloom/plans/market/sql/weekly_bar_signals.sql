-- uses: traded_bars
WITH days AS (
    SELECT *, (lead(close, 30) OVER (PARTITION BY ticker ORDER BY bar_date) / close - 1) * 100 AS forward_return
    FROM traded_bars
), weeks AS (
    SELECT ticker, date_trunc('week', bar_date)::DATE AS week_start, count(*) AS n_bars,
           first(open ORDER BY bar_date) FILTER (isfinite(open)) AS open,
           max(high) FILTER (isfinite(high)) AS high, min(low) FILTER (isfinite(low)) AS low,
           last(close ORDER BY bar_date) AS close, sum(volume) FILTER (isfinite(volume)) AS volume,
           last(forward_return ORDER BY bar_date) AS forward_return
    FROM days GROUP BY ticker, week_start
)
SELECT ticker, week_start, n_bars, open, high, low, close, volume,
       CASE WHEN count(change) OVER last_14 = 14
            THEN 100 - 100 / (1 + avg(greatest(change, 0)) OVER last_14
                                  / nullif(avg(greatest(-change, 0)) OVER last_14, 0))
       END AS rsi,
       CASE WHEN rsi > 80 THEN 'overbought' WHEN rsi < 25 THEN 'oversold' END AS zone, forward_return
FROM (SELECT *, close - lag(close) OVER (PARTITION BY ticker ORDER BY week_start) AS change FROM weeks)
WINDOW last_14 AS (PARTITION BY ticker ORDER BY week_start ROWS 13 PRECEDING)
