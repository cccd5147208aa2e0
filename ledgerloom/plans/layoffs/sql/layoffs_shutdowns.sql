-- uses: layoffs_clean
SELECT *, rank() OVER (ORDER BY funds_raised DESC NULLS FIRST) AS funds_rank
FROM (
    SELECT company, industry, stage, country, layoff_date, total_laid_off,
           CASE WHEN NOT isnan(funds_raised) THEN funds_raised END AS funds_raised
    FROM layoffs_clean
    WHERE share_laid_off = 1
)
