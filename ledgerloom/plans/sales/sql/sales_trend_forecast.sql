-- uses: sales_clean
WITH used AS (
    SELECT item, date_diff('month', date_trunc('month', min(txn_date) OVER ()), date_trunc('month', txn_date)) AS x,
           total
    FROM sales_clean
    WHERE item IS NOT NULL AND txn_date IS NOT NULL
), grid AS (
    SELECT item, unnest(generate_series(0, (SELECT max(x) FROM used))) AS x FROM (SELECT DISTINCT item FROM used)
), lines AS (
    SELECT item, count(*)::INT AS n_months,
           CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept
    FROM (SELECT item, x, coalesce(sum(total), 0) AS y FROM grid LEFT JOIN used USING (item, x) GROUP BY item, x)
    GROUP BY item
)
SELECT *, intercept + slope * n_months AS next_month_forecast FROM lines
