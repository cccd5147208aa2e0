-- uses: scored_accounts
WITH described AS (
    SELECT model, label, (score >= 0.5)::INT AS flagged,
           CASE sex WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE 'Unknown' END AS sex,
           CASE WHEN education = 1 THEN 'Graduate' WHEN education = 2 THEN 'University'
                WHEN education = 3 THEN 'High School' WHEN education IN (0, 4, 5, 6) THEN 'Other'
                ELSE 'Unknown' END AS education,
           CASE WHEN marriage = 1 THEN 'Married' WHEN marriage = 2 THEN 'Single' WHEN marriage IN (0, 3) THEN 'Other'
                ELSE 'Unknown' END AS marriage,
           CASE WHEN age BETWEEN 1 AND 25 THEN 'age_to_25' WHEN age BETWEEN 26 AND 35 THEN 'age_25_35'
                WHEN age BETWEEN 36 AND 50 THEN 'age_35_50' WHEN age BETWEEN 51 AND 200 THEN 'age_over_50'
                ELSE 'Unknown' END AS age
    FROM scored_accounts JOIN card_accounts USING (id)
), rates AS (
    SELECT model, trait, segment, count(*) AS n, avg(label) AS default_rate, avg(flagged) AS flag_rate,
           avg(flagged) FILTER (label = 1) AS recall, avg(flagged) FILTER (label = 0) AS false_flag_rate
    FROM described UNPIVOT (segment FOR trait IN (sex, education, marriage, age))
    GROUP BY ALL
), marks AS (
    SELECT model, trait, max(1 - flag_rate) AS most_passed, min(false_flag_rate) AS fewest_wrong
    FROM rates
    WHERE n >= 30 AND segment != 'Unknown'
    GROUP BY ALL
)
SELECT rates.*, (1 - flag_rate) / nullif(most_passed, 0) AS pass_ratio, false_flag_rate - fewest_wrong AS false_flag_gap
FROM rates LEFT JOIN marks USING (model, trait)
