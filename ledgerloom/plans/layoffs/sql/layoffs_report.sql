-- uses: layoffs_clean
WITH labelled AS (
    SELECT unnest(['company', 'industry', 'country', 'stage', 'year', 'month']) AS dimension,
           unnest([company, industry, country, stage, year(layoff_date)::TEXT, month(layoff_date)::TEXT]) AS label,
           total_laid_off, share_laid_off
    FROM layoffs_clean
), totals AS (
    SELECT dimension, label, sum(total_laid_off)::BIGINT AS total_laid_off, avg(share_laid_off)::DOUBLE AS avg_share
    FROM labelled
    WHERE dimension <> 'month' OR label IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE dimension
    WHEN 'year' THEN row_number() OVER (PARTITION BY dimension ORDER BY TRY_CAST(label AS INT) DESC NULLS FIRST)
    WHEN 'month' THEN row_number() OVER (PARTITION BY dimension ORDER BY TRY_CAST(label AS INT))
    ELSE row_number() OVER (PARTITION BY dimension ORDER BY total_laid_off DESC NULLS FIRST, label NULLS LAST)
    END AS place
FROM totals
