-- uses: negotiated_rates, consumption_ledger, crm_portfolio
SELECT r.* REPLACE (CASE r."full" WHEN 'True' THEN 'Plein Credit' WHEN '' THEN '-' ELSE r."full" END AS "full"),
       l.* EXCLUDE (societyName, companyId),
       upper(replace(p.societyName, 'ß', 'ss')) AS societyName_y,
       coalesce(p.company_status, '-') AS company_status,
       p.* EXCLUDE (societyName, societyId, company_status)
FROM negotiated_rates r
LEFT JOIN consumption_ledger l ON l.companyId = r.societyId AND upper(replace(l.societyName, 'ß', 'ss')) = r.societyName
LEFT JOIN crm_portfolio p ON p.societyId = r.societyId
