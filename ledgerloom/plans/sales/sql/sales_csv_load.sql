-- uses: sales_parsed
SELECT * EXCLUDE (copy_no) FROM sales_parsed
