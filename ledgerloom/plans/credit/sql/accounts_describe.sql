-- uses: account_cells
SELECT column_name, count(value) AS n, count(*) - count(value) AS n_missing, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM account_cells
GROUP BY column_name
