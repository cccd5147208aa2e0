-- The last delivery of each bar, if it has a usable close.
-- uses: bars_upsert
SELECT * EXCLUDE (fetched_at, first_fetched_at) FROM bars_upsert WHERE isfinite(close) AND close > 0
