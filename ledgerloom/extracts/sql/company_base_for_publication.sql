-- uses: company_base_as_text
SELECT * REPLACE (TRY_CAST(sub_price AS DECIMAL(18, 2)) AS sub_price)
FROM (SELECT coalesce(COLUMNS(*), '') FROM company_base_as_text)
