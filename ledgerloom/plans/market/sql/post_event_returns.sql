-- uses: traded_bars
SELECT event_id, ticker, event_date, min(bar_date) AS first_date, max(bar_date) AS last_date, count(*) AS n_bars,
       (arg_max(close, bar_date) / arg_min(close, bar_date) - 1) * 100 AS return_pct
FROM asset_events JOIN traded_bars USING (ticker)
WHERE bar_date BETWEEN event_date AND event_date + INTERVAL 1 YEAR
GROUP BY ALL
HAVING count(*) > 10
