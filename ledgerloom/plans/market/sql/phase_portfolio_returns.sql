-- uses: traded_bars, cycle_phases
WITH followers AS (
    SELECT ticker AS follower, benchmark_ticker AS ticker FROM assets WHERE benchmark_ticker <> assets.ticker
), leads AS (
    SELECT ticker, bar_date, cycle_phase, lag(bar_date) OVER so_far AS day_before,
           coalesce(last_value(lead_share IGNORE NULLS) OVER so_far, 0)::DOUBLE AS lead_weight,
           coalesce(last_value(follower_share IGNORE NULLS) OVER so_far, 0)::DOUBLE AS follower_weight,
           coalesce((close / lag(close) OVER so_far - 1) * 100, 0) AS lead_return,
           100 * close / first_value(close) OVER so_far AS hold_value
    FROM traded_bars JOIN cycle_phases USING (ticker, bar_date) SEMI JOIN followers USING (ticker)
    LEFT JOIN (VALUES ('Accumulation', 0.6, 0.2), ('Markup', 0.4, 0.5), ('Distribution', 0.3, 0.1), ('Markdown', 0.1, 0))
        AS shares(cycle_phase, lead_share, follower_share) USING (cycle_phase)
    WINDOW so_far AS (PARTITION BY ticker ORDER BY bar_date)
), followed AS (
    SELECT day.ticker, day.bar_date, avg((now.close / before.close - 1) * 100) AS mean_return
    FROM (SELECT * FROM leads JOIN followers USING (ticker) WHERE day_before IS NOT NULL) AS day
    ASOF JOIN traded_bars AS now ON now.ticker = follower AND now.bar_date <= day.bar_date
    ASOF JOIN traded_bars AS before ON before.ticker = follower AND before.bar_date <= day_before
    GROUP BY ALL
), earned AS (
    SELECT *, coalesce(mean_return, 0) AS follower_return,
           coalesce(lag(lead_weight) OVER so_far * lead_return + lag(follower_weight) OVER so_far * follower_return, 0)
               AS portfolio_return
    FROM leads LEFT JOIN followed USING (ticker, bar_date)
    WINDOW so_far AS (PARTITION BY ticker ORDER BY bar_date)
)
SELECT ticker, bar_date, cycle_phase, lead_weight, follower_weight, lead_return, follower_return, portfolio_return,
       100 * product(1 + portfolio_return / 100) OVER (PARTITION BY ticker ORDER BY bar_date) AS portfolio_value, hold_value
FROM earned
