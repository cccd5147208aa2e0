-- uses: scored_accounts
WITH counts AS (
    SELECT model, threshold_pct,
           count(*) FILTER (score >= threshold_pct / 100 AND label = 1) AS tp,
           count(*) FILTER (score >= threshold_pct / 100 AND label = 0) AS fp,
           count(*) FILTER (score < threshold_pct / 100 AND label = 1) AS fn,
           count(*) FILTER (score < threshold_pct / 100 AND label = 0) AS tn
    FROM (SELECT *, unnest(range(10, 91))::INT AS threshold_pct FROM scored_accounts)
    GROUP BY ALL
)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       (22500 * fn + 200 * (tp + fp))::DOUBLE AS total_cost, 22500 * (tp + fn) - total_cost AS net_savings
FROM counts
