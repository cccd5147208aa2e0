-- uses: accounts_clean, account_features
SELECT dimension, segment, count(*) AS n_accounts, sum(label)::BIGINT AS n_defaults, avg(label) AS default_rate
FROM (
    SELECT label,
           unnest(['all', 'pay_sep', 'education', 'marriage', 'n_late_payments']) AS dimension,
           unnest(['all', pay_sep::TEXT,
                   CASE education WHEN 1 THEN 'Graduate' WHEN 2 THEN 'University' WHEN 3 THEN 'High School'
                                  WHEN 4 THEN 'Other' ELSE education::TEXT END,
                   CASE marriage WHEN 1 THEN 'Married' WHEN 2 THEN 'Single' WHEN 3 THEN 'Other' ELSE marriage::TEXT END,
                   n_late_payments::TEXT]) AS segment
    FROM accounts_clean JOIN account_features USING (id)
    WHERE label IN (0, 1)
)
WHERE segment IS NOT NULL
GROUP BY ALL
