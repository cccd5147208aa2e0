-- uses: accounts_clean
WITH measured AS (
    SELECT label, unnest(['credit_limit', 'age']) AS measure, unnest([80, 40]) AS bins, unnest([credit_limit, age]) AS x
    FROM accounts_clean
    WHERE label IN (0, 1)
), ranged AS (
    SELECT *, min(x) OVER (PARTITION BY measure) AS lo, max(x) OVER (PARTITION BY measure) AS hi,
           median(x) OVER (PARTITION BY measure, label) AS label_median
    FROM measured
    WHERE x IS NOT NULL
)
SELECT measure, label, bin, lo + bin * (hi - lo) / bins AS bin_low, count(*) AS n, label_median
FROM (SELECT *, if(lo = hi, 0, least(floor(bins * (x - lo) / nullif(hi - lo, 0)), bins - 1))::INT AS bin FROM ranged)
GROUP BY ALL
