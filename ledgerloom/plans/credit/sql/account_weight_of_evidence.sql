-- uses: account_bins
WITH counts AS (
    SELECT feature, bin, above, up_to, count(*) AS n, sum(label)::DOUBLE AS defaults
    FROM account_bins
    WHERE label IN (0, 1)
    GROUP BY ALL
), shares AS (
    SELECT *,
           if(sum(defaults) OVER own > 0, (defaults + 0.5) / sum(defaults + 0.5) OVER own, NULL) AS of_defaults,
           if(sum(n - defaults) OVER own > 0, (n - defaults + 0.5) / sum(n - defaults + 0.5) OVER own, NULL) AS of_rest
    FROM counts
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature, bin, above, up_to, n, defaults / n AS positive_rate, ln(of_defaults / of_rest) AS evidence,
       sum((of_defaults - of_rest) * ln(of_defaults / of_rest)) OVER (PARTITION BY feature) AS information_value
FROM shares
