-- uses: event_window_returns, statement_signals
WITH returns AS (
    SELECT market, ticker, stance, day0_ret AS x,
           quantile_cont(day0_ret, [0.25, 0.5, 0.75]) OVER (PARTITION BY ticker, stance) AS q
    FROM event_window_returns JOIN statement_signals USING (doc_id, market)
    WHERE day0_ret IS NOT NULL
)
SELECT market, ticker, stance, count(*) AS n, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside FROM returns)
GROUP BY ALL
