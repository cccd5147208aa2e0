-- uses: ingested_traded_bars as traded_bars, latest_snapshot, rebased_prices, return_statistics, rolling_volatility
-- uses: return_correlations
SELECT assets.market, ticker, asset, n_bars, latest_snapshot.bar_date AS last_date, final_rebased,
       coalesce(return_statistics.n, 0) AS n_returns, mean AS mean_return, std AS std_return, excess_kurtosis,
       mean_volatility, r AS benchmark_r, cycle_phase, drawdown, max_drawdown
FROM latest_snapshot
JOIN assets USING (ticker)
JOIN (SELECT ticker, count(*) AS n_bars FROM traded_bars GROUP BY ticker) USING (ticker)
LEFT JOIN (SELECT ticker, arg_max(rebased, bar_date) AS final_rebased FROM rebased_prices GROUP BY ticker) USING (ticker)
LEFT JOIN return_statistics USING (ticker)
LEFT JOIN (SELECT ticker, avg(volatility) AS mean_volatility FROM rolling_volatility GROUP BY ticker) USING (ticker)
LEFT JOIN return_correlations ON ticker_a = ticker AND ticker_b = benchmark_ticker
