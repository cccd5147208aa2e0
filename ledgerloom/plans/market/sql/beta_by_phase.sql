-- uses: returns_and_drawdown, cycle_phases
SELECT ticker, benchmark_ticker, cycle_phase, count(*) AS n,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha
FROM assets
JOIN (SELECT ticker, bar_date, daily_return AS y FROM returns_and_drawdown) USING (ticker)
JOIN (
    SELECT ticker AS benchmark_ticker, bar_date, cycle_phase, daily_return AS x
    FROM returns_and_drawdown JOIN cycle_phases USING (ticker, bar_date)
) USING (benchmark_ticker, bar_date)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
