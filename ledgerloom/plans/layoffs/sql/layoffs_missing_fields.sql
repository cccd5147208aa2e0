-- uses: layoffs_with_share
SELECT 'no_industry' AS problem, company, layoff_date, industry, total_laid_off, percentage_laid_off, source
FROM layoffs_with_share
WHERE coalesce(industry, '') = ''
UNION ALL
SELECT 'no_measures', company, layoff_date, industry, total_laid_off, percentage_laid_off, source
FROM layoffs_with_share
WHERE total_laid_off IS NULL AND share_laid_off IS NULL
