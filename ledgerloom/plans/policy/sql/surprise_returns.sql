-- uses: event_window_returns, statement_surprises
SELECT market, ticker, surprise_type, count(day0_ret) AS n, avg(day0_ret) AS mean_return,
       quantile_cont(day0_ret, 0.25) AS q1, quantile_cont(day0_ret, 0.5) AS median, quantile_cont(day0_ret, 0.75) AS q3
FROM event_window_returns JOIN statement_surprises USING (doc_id, market)
GROUP BY ALL
