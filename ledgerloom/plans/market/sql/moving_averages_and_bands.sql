-- uses: traded_bars
WITH frames AS (
    SELECT ticker, bar_date, close,
           CASE WHEN count(*) OVER last_50 = 50
                THEN if(min(close) OVER last_50 = max(close) OVER last_50, close, avg(close) OVER last_50)
           END AS sma_50,
           CASE WHEN count(*) OVER last_200 = 200
                THEN if(min(close) OVER last_200 = max(close) OVER last_200, close, avg(close) OVER last_200)
           END AS sma_200,
           CASE WHEN count(*) OVER last_20 = 20 THEN list(close) OVER last_20 END AS closes
    FROM traded_bars
    WINDOW last_20 AS (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING),
           last_50 AS (PARTITION BY ticker ORDER BY bar_date ROWS 49 PRECEDING),
           last_200 AS (PARTITION BY ticker ORDER BY bar_date ROWS 199 PRECEDING)
)
SELECT ticker, bar_date, close, sma_50, sma_200, mid + 2 * s AS bb_upper, mid AS bb_mid, mid - 2 * s AS bb_lower,
       4 * s / mid AS bb_width, (close - (mid - 2 * s)) / nullif(4 * s, 0) AS bb_pct
FROM (SELECT *, list_avg(closes) AS mid, list_stddev_samp(closes) AS s FROM frames)
