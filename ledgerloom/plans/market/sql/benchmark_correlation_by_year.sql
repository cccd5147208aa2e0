-- uses: aligned_returns
SELECT own.ticker, benchmark_ticker, year(own.bar_date)::INT AS year, count(*) AS n,
       CASE WHEN min(own.ret) < max(own.ret) AND min(other.ret) < max(other.ret) THEN corr(own.ret, other.ret) END AS r
FROM assets
JOIN aligned_returns AS own ON own.ticker = assets.ticker
JOIN aligned_returns AS other ON other.ticker = benchmark_ticker AND other.bar_date = own.bar_date
GROUP BY ALL
