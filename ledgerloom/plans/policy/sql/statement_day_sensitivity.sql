-- uses: event_window_returns
SELECT market, ticker, benchmark_ticker, count(*) AS n, stddev_samp(y) / nullif(stddev_samp(x), 0) AS volatility_ratio,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM assets
JOIN (SELECT doc_id, ticker, day0_ret AS y FROM event_window_returns) USING (ticker)
JOIN (SELECT doc_id, ticker AS benchmark_ticker, day0_ret AS x FROM event_window_returns)
    USING (doc_id, benchmark_ticker)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
