-- uses: account_cells
WITH chosen AS (
    SELECT * FROM account_cells
    WHERE column_name IN ('label', 'credit_limit', 'age', 'pay_sep', 'pay_aug', 'pay_jul',
                          'bill_sep', 'paid_sep', 'bill_aug', 'paid_aug')
)
SELECT column_a, column_b, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM chosen AS a JOIN chosen AS b USING (id)
)
GROUP BY ALL
