-- uses: traded_bars
WITH listed AS (SELECT market, ticker, bar_date, close FROM traded_bars JOIN assets USING (ticker))
SELECT market, ticker, bar_date, close
FROM (SELECT DISTINCT market, ticker FROM listed)
JOIN (SELECT DISTINCT market, bar_date FROM listed) USING (market)
LEFT JOIN listed USING (market, ticker, bar_date)
