-- uses: scored_accounts
WITH bins AS (
    SELECT model, least(floor(score * 10), 9)::INT AS bin, count(*) AS n,
           avg(score) AS mean_score, avg(label) AS positive_rate
    FROM scored_accounts
    GROUP BY ALL
), gaps AS (
    SELECT model, sum(n * abs(mean_score - positive_rate)) / sum(n) AS calibration_error FROM bins GROUP BY model
), errors AS (
    SELECT model, avg((score - label) ** 2) AS brier_score FROM scored_accounts GROUP BY model
)
SELECT * FROM bins JOIN gaps USING (model) JOIN errors USING (model)
