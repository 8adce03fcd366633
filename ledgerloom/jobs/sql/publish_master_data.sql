-- uses: company_base, crm_current_accounts, negotiated_rates
SELECT *, (row_count + 1) * column_count AS cell_count
FROM (SELECT 'companies' AS name, count(*) AS row_count, 13 AS column_count FROM company_base
      UNION ALL SELECT 'accounts', count(*), 10 FROM crm_current_accounts
      UNION ALL SELECT 'rates', count(*), 7 FROM negotiated_rates)
