-- uses: scored_accounts, score_ranking_metrics
WITH sides AS (
    SELECT own.model, rival.model AS champion, own.id, own.label,
           unnest(['own', 'rival']) AS side, unnest([own.score, rival.score]) AS score
    FROM scored_accounts AS own JOIN scored_accounts AS rival USING (id)
    WHERE rival.model = (SELECT model FROM score_ranking_metrics ORDER BY roc_auc DESC NULLS LAST, model LIMIT 1)
), placed AS (
    SELECT *, CASE label WHEN 1 THEN (sum(1 - label) OVER (whole ORDER BY score) - sum(1 - label) OVER tied / 2)
                                     / nullif(sum(1 - label) OVER whole, 0)
                         ELSE (sum(label) OVER (whole ORDER BY score DESC) - sum(label) OVER tied / 2)
                              / nullif(sum(label) OVER whole, 0) END AS placement
    FROM sides
    WINDOW whole AS (PARTITION BY model, side), tied AS (PARTITION BY model, side, score)
), pairs AS (
    SELECT model, champion, id, label,
           min(placement) FILTER (side = 'own') AS own, min(placement) FILTER (side = 'rival') AS rival
    FROM placed
    GROUP BY ALL
), areas AS (
    SELECT model, champion, count(*) AS n, sum(label)::BIGINT AS n_positive,
           avg(own) FILTER (label = 1) AS roc_auc,
           sqrt(var_samp(own) FILTER (label = 1) / n_positive
                + var_samp(own) FILTER (label = 0) / (n - n_positive)) AS auc_error,
           avg(rival) FILTER (label = 1) AS champion_auc,
           avg(own - rival) FILTER (label = 1) AS difference,
           sqrt(var_samp(own - rival) FILTER (label = 1) / n_positive
                + var_samp(own - rival) FILTER (label = 0) / (n - n_positive)) AS difference_error
    FROM pairs
    GROUP BY model, champion
)
-- 95% of a normal distribution lies within 1.959963984540054 deviations of its mean.
SELECT * EXCLUDE (reach), difference - reach AS difference_low, difference + reach AS difference_high,
       abs(difference) > reach AS significant
FROM (SELECT *, 1.959963984540054 * difference_error AS reach FROM areas)
