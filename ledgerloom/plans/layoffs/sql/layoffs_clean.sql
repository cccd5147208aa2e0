-- uses: layoffs_with_share
SELECT company, location, total_laid_off, layoff_date, share_laid_off, industry, source, stage, funds_raised,
       CASE WHEN country = 'UAE' THEN 'United Arab Emirates' ELSE country END AS country, date_added
FROM layoffs_with_share
WHERE total_laid_off IS NOT NULL OR share_laid_off IS NOT NULL
