-- Both correlations of each group of pairs. The p-values are the finite series of Student's t for whole degrees
-- of freedom (Abramowitz and Stegun, 26.7.3 and 26.7.4).
-- uses: signal_pairs
WITH ranked AS (
    SELECT *,
           (rank() OVER (test ORDER BY x) + count(*) OVER (test ORDER BY x)) / 2 AS x_rank,
           (rank() OVER (test ORDER BY y) + count(*) OVER (test ORDER BY y)) / 2 AS y_rank
    FROM signal_pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW test AS (PARTITION BY ticker, signal, horizon)
), correlated AS (
    SELECT market, ticker, signal, horizon, count(*) AS n,
           CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y)
                THEN [corr(x, y), corr(x_rank, y_rank)] END AS r
    FROM ranked
    GROUP BY ALL
), tested AS (
    SELECT *, list_transform(list_transform(r, lambda one: least(abs(one), 1)), lambda s:
        1 - (n % 2) * 2 * asin(s) / pi() - s / sqrt(pi()) * coalesce(list_sum(list_transform(
            range(n % 2, n - 3, 2), lambda k: exp(lgamma((k + 1) / 2) - lgamma(k / 2 + 1)) * pow(1 - s * s, k / 2)
        )), 0)) AS p
    FROM correlated
)
SELECT market, ticker, signal, horizon, n, round(r[1], 4) AS pearson_r, round(p[1], 4) AS pearson_p,
       round(r[2], 4) AS spearman_r, round(p[2], 4) AS spearman_p,
       coalesce(list_min(p) < 0.05, false) AS significant_5pct
FROM tested
