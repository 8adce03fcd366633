-- uses: company_years, crm_current_accounts
SELECT societyId, societyName, account, fin_contrat, (fin_contrat - DATE '2026-01-01')::INTEGER AS days_left,
       coalesce(total_amount, 0)::DECIMAL(28, 2) AS total_amount
FROM crm_current_accounts LEFT JOIN company_years ON companyId = societyId AND "range" = '2024-2025'
WHERE company_status = 'ACTIF' AND fin_contrat < DATE '2026-07-01'
