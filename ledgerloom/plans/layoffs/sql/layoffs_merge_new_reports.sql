-- uses: layoffs_clean
SELECT DISTINCT * FROM layoffs_clean
