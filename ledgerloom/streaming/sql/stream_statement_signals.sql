-- uses: statement_signals
SELECT * EXCLUDE (stmt_year, url, cleaned_text, hawk_norm, dove_norm) FROM statement_signals
