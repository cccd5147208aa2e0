-- uses: returns_and_drawdown, moving_averages_and_bands, relative_strength, cycle_phases
SELECT ticker, bar_date, close, cycle_phase, rsi, bb_pct, drawdown,
       min(drawdown) OVER (PARTITION BY ticker) AS max_drawdown
FROM returns_and_drawdown
JOIN moving_averages_and_bands USING (ticker, bar_date, close)
JOIN relative_strength USING (ticker, bar_date)
JOIN cycle_phases USING (ticker, bar_date)
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)
