-- uses: cycle_phases, returns_and_drawdown
WITH returns AS (
    SELECT ticker, cycle_phase, daily_return AS x
    FROM cycle_phases JOIN returns_and_drawdown USING (ticker, bar_date)
    WHERE daily_return IS NOT NULL
), boxes AS (
    SELECT ticker, cycle_phase, count(*) AS n,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM returns
    GROUP BY ALL
)
SELECT ticker, cycle_phase, n, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM returns JOIN boxes USING (ticker, cycle_phase)
)
GROUP BY ALL
