-- uses: returns_and_drawdown
SELECT ticker, year,
       sum(x) FILTER (month = 1) AS m01, sum(x) FILTER (month = 2) AS m02, sum(x) FILTER (month = 3) AS m03,
       sum(x) FILTER (month = 4) AS m04, sum(x) FILTER (month = 5) AS m05, sum(x) FILTER (month = 6) AS m06,
       sum(x) FILTER (month = 7) AS m07, sum(x) FILTER (month = 8) AS m08, sum(x) FILTER (month = 9) AS m09,
       sum(x) FILTER (month = 10) AS m10, sum(x) FILTER (month = 11) AS m11, sum(x) FILTER (month = 12) AS m12
FROM (
    SELECT ticker, year(bar_date)::INT AS year, month(bar_date) AS month, coalesce(daily_return, 0) AS x
    FROM returns_and_drawdown
)
GROUP BY ticker, year
