-- uses: all_conformed_months
SELECT * FROM all_conformed_months
