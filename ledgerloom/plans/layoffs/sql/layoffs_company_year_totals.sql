-- uses: layoffs_clean
SELECT *, rank() OVER (ORDER BY total_laid_off DESC NULLS FIRST) AS overall_rank
FROM (
    SELECT company, year(layoff_date)::INT AS year, sum(total_laid_off)::BIGINT AS total_laid_off
    FROM layoffs_clean
    GROUP BY ALL
)
