-- uses: layoffs_clean
SELECT *, (sum(total_laid_off) OVER (ORDER BY year, month))::BIGINT AS running_total
FROM (
    SELECT year(layoff_date)::INT AS year, month(layoff_date)::INT AS month,
           sum(total_laid_off)::BIGINT AS total_laid_off
    FROM layoffs_clean
    WHERE layoff_date IS NOT NULL
    GROUP BY ALL
)
