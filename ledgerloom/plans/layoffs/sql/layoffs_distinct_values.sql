SELECT 'company' AS column_name, company AS value, count(*) AS n_rows FROM layoff_reports GROUP BY company
UNION ALL
SELECT 'industry', industry, count(*) FROM layoff_reports GROUP BY industry
UNION ALL
SELECT 'country', country, count(*) FROM layoff_reports GROUP BY country
