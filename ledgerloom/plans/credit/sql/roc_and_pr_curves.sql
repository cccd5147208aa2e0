-- uses: scored_accounts
SELECT model, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(n - positives, 0) AS fpr,
       tp / (tp + fp) AS precision, positives / n AS prevalence
FROM (
    SELECT DISTINCT model, score AS threshold,
           (sum(label) OVER at_least)::BIGINT AS tp, (sum(1 - label) OVER at_least)::BIGINT AS fp,
           sum(label) OVER (PARTITION BY model) AS positives, count(*) OVER (PARTITION BY model) AS n
    FROM scored_accounts
    WINDOW at_least AS (PARTITION BY model ORDER BY score DESC)
)
