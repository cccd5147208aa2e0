"""Clean layoff reports and aggregate them by company, industry, country and time period."""
