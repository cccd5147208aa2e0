-- uses: event_window_returns, statement_signals
SELECT market, ticker, stance, count(y) AS n, avg(y) AS mean_return, stddev_samp(y) AS std_return,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM (
    SELECT market, ticker, stance, if(day0_ret IS NULL, NULL, net_hawk_score) AS x, day0_ret AS y
    FROM event_window_returns JOIN statement_signals USING (doc_id, market)
)
GROUP BY ALL
