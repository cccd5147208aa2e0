-- uses: traded_bars
WITH histories AS (
    SELECT market, ticker, list(bar_date ORDER BY bar_date) AS days, list(close ORDER BY bar_date) AS closes
    FROM traded_bars JOIN assets USING (ticker)
    GROUP BY ALL
)
SELECT doc_id, market, ticker, stmt_date, days[i] AS anchor_date,
       (closes[i] / closes[i - 1] - 1) * 100 AS day0_ret,
       (closes[least(i + 3, len(days))] / closes[i] - 1) * 100 AS fwd_ret,
       (closes[i] / closes[i - 3] - 1) * 100 AS pre_ret
FROM (
    SELECT *, len(list_filter(days, lambda day: day < stmt_date)) + 1 AS i FROM statements JOIN histories USING (market)
)
WHERE i BETWEEN 4 AND len(days)
