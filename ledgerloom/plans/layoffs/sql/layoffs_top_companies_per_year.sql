-- uses: layoffs_company_year_totals
SELECT year, company, total_laid_off,
       (dense_rank() OVER (PARTITION BY year ORDER BY total_laid_off DESC))::INT AS ranking
FROM layoffs_company_year_totals
WHERE total_laid_off IS NOT NULL
QUALIFY ranking <= 5
