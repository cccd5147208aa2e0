-- uses: aligned_returns
SELECT market, ticker, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max,
       CASE WHEN count(*) < 4 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE kurtosis(x) END AS excess_kurtosis
FROM (SELECT *, ret * 100 AS x FROM aligned_returns)
GROUP BY market, ticker
