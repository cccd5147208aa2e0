-- uses: aligned_returns
SELECT market, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n,
       CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS r
FROM aligned_returns AS a JOIN aligned_returns AS b USING (market, bar_date)
GROUP BY ALL
