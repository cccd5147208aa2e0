-- uses: ingested_traded_bars as traded_bars, cycle_phases, returns_and_drawdown
SELECT ticker, asset, cycle_phase, count(*) AS n_days,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY ticker) AS pct_days,
       count(daily_return) AS n_returns, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS std_return
FROM cycle_phases JOIN returns_and_drawdown USING (ticker, bar_date) JOIN assets USING (ticker)
GROUP BY ticker, asset, cycle_phase
