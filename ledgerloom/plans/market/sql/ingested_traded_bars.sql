-- The ingested bars that have a usable close.
-- uses: bars_ingest
SELECT * EXCLUDE (asset, market) FROM bars_ingest WHERE isfinite(close) AND close > 0
