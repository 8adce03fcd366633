-- uses: company_years, crm_current_accounts
SELECT "range", account,
       (row_number() OVER (PARTITION BY "range", account ORDER BY total_amount DESC, companyId))::INTEGER AS place,
       companyId, total_amount
FROM company_years LEFT JOIN crm_current_accounts ON societyId = companyId
QUALIFY place <= 10
