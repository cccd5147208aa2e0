SELECT *, row_number() OVER (
           PARTITION BY company, location, total_laid_off, layoff_date, percentage_laid_off, industry, source,
                        stage, funds_raised, country, date_added) AS row_num
FROM layoff_reports
QUALIFY row_num > 1
