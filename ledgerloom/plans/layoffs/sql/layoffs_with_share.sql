-- Raw reports with the percentage read as a share.
SELECT * EXCLUDE (number),
       CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(TRY_CAST(number AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(9, 4)) END AS share_laid_off
FROM (SELECT *, trim(replace(percentage_laid_off, '%', ''), ' ') AS number FROM layoff_reports)
