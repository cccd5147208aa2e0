-- uses: cycle_phases, returns_and_drawdown
WITH days AS (
    SELECT ticker, daily_return AS x, lag(cycle_phase) OVER (PARTITION BY ticker ORDER BY bar_date) AS cycle_phase
    FROM cycle_phases JOIN returns_and_drawdown USING (ticker, bar_date)
)
SELECT ticker, cycle_phase, count(*) AS n, avg(x) AS mean_next_return,
       avg(x) / nullif(stddev_samp(x), 0) * sqrt(252) AS sharpe, holding_sharpe
FROM days
JOIN (SELECT ticker, avg(x) / nullif(stddev_samp(x), 0) * sqrt(252) AS holding_sharpe FROM days GROUP BY ticker)
    USING (ticker)
WHERE x IS NOT NULL
GROUP BY ALL
