-- uses: scored_accounts
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY score)
                  + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mean_rank,
           avg(label) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here
    FROM scored_accounts
)
SELECT model, count(*) AS n, sum(label)::BIGINT AS n_positive,
       (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * (n - n_positive), 0) AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS pr_auc,
       2 * roc_auc - 1 AS gini
FROM ranked
GROUP BY model
