-- uses: traded_bars, moving_averages_and_bands, ema_macd, relative_strength, volume_indicators
-- uses: returns_and_drawdown, cycle_phases
SELECT traded_bars.*, sma_50, sma_200, ema_21, rsi, macd, macd_signal, macd_histogram,
       bb_upper, bb_mid, bb_lower, bb_width, bb_pct, obv, vol_sma20, vol_ratio, drawdown, daily_return, cycle_phase
FROM traded_bars
JOIN moving_averages_and_bands USING (ticker, bar_date)
JOIN ema_macd USING (ticker, bar_date)
JOIN relative_strength USING (ticker, bar_date)
JOIN volume_indicators USING (ticker, bar_date)
JOIN returns_and_drawdown USING (ticker, bar_date)
JOIN cycle_phases USING (ticker, bar_date)
