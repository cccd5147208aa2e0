-- uses: scored_accounts
WITH matrix AS (
    SELECT model,
           count(*) FILTER (score >= 0.5 AND label = 1) AS tp, count(*) FILTER (score >= 0.5 AND label = 0) AS fp,
           count(*) FILTER (score < 0.5 AND label = 1) AS fn, count(*) FILTER (score < 0.5 AND label = 0) AS tn,
           (tp + tn) / count(*) AS accuracy
    FROM scored_accounts
    GROUP BY model
), classes AS (
    SELECT model, line, coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, support
    FROM (
        SELECT model, unnest(['Default', 'No Default']) AS line, unnest([tp, tn]) AS hits,
               unnest([tp + fp, tn + fn]) AS predicted, unnest([tp + fn, tn + fp]) AS support
        FROM matrix
    )
), lines AS (
    SELECT model, line, p AS precision, r AS recall, f1, support FROM classes
    UNION ALL
    SELECT model, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes GROUP BY model
    UNION ALL
    SELECT model, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
           sum(f1 * support) / sum(support), sum(support)::BIGINT
    FROM classes GROUP BY model
)
SELECT * FROM lines JOIN matrix USING (model)
