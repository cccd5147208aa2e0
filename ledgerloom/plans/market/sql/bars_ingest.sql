-- uses: bars_upsert
SELECT ticker, asset, market, bar_date, open, high, low, close, volume
FROM bars_upsert JOIN assets USING (ticker)
WHERE bar_date >= DATE '2018-01-01' AND bar_date < DATE '2024-12-31'
