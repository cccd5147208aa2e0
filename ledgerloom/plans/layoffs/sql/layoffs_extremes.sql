-- uses: layoffs_clean
SELECT count(*) AS n_rows, max(total_laid_off) AS max_laid_off, max(share_laid_off) AS max_share,
       min(layoff_date) AS first_date, max(layoff_date) AS last_date
FROM layoffs_clean
