-- uses: all_conformed_months
SELECT * FROM all_conformed_months WHERE "range" = '2024-2025'
