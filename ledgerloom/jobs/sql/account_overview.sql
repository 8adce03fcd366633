-- uses: consumption_ledger, company_base, crm_portfolio
SELECT l.* RENAME (companyId AS societyId),
       b.* EXCLUDE (societyId) RENAME (societyName AS societyName_y),
       p.* EXCLUDE (societyId) RENAME (societyName AS societyName_crm)
FROM consumption_ledger l
LEFT JOIN company_base b ON b.societyId = l.companyId
LEFT JOIN crm_portfolio p ON p.societyId = l.companyId
