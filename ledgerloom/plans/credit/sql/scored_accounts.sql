-- Each valid outside score once, beside its account's known outcome.
SELECT model, id, score, default_next_month AS label
FROM (SELECT DISTINCT * FROM bureau_scores) JOIN card_accounts ON id = account_id
WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND default_next_month IN (0, 1)
