-- uses: statement_signals, returns_and_drawdown
WITH following AS (
    SELECT doc_id, market, ticker, uncertainty_count, daily_return
    FROM statement_signals JOIN assets USING (market) JOIN returns_and_drawdown USING (ticker)
    WHERE bar_date > stmt_date
    QUALIFY row_number() OVER (PARTITION BY doc_id, ticker ORDER BY bar_date) <= 5
), pairs AS (
    SELECT doc_id, market, ticker, uncertainty_count AS x, stddev_samp(daily_return ORDER BY daily_return) AS y
    FROM following
    GROUP BY ALL
    HAVING count(daily_return) = 5
)
SELECT market, ticker, count(*) AS n, avg(y) AS mean_volatility,
       CASE WHEN count(*) >= 5 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY ALL
