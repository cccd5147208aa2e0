-- uses: aligned_returns
WITH ranged AS (
    SELECT *, min(ret) OVER (PARTITION BY market) AS lo, max(ret) OVER (PARTITION BY market) AS hi FROM aligned_returns
)
SELECT market, ticker, bin, lo + bin * (hi - lo) / 150 AS bin_low, count(*) AS n
FROM (SELECT *, if(lo = hi, 0, least(floor(150 * (ret - lo) / nullif(hi - lo, 0)), 149))::INT AS bin FROM ranged)
GROUP BY ALL
