-- uses: indicator_suite
SELECT ticker, bar_date, count(*) OVER (PARTITION BY ticker) AS n_bars, close,
       sma_50, sma_200, ema_21, rsi, macd, macd_signal, bb_pct, obv, drawdown, cycle_phase
FROM indicator_suite
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)
