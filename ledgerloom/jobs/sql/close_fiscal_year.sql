-- uses: consumption_ledger, all_conformed_months
SELECT * EXCLUDE (is_current)
FROM (SELECT *, false AS is_current FROM consumption_ledger
      UNION ALL BY NAME
      SELECT *, true AS is_current FROM all_conformed_months WHERE "range" = '2025-2026')
QUALIFY row_number() OVER (PARTITION BY raison, year_month, month, year, billingId, "range", societyName, companyId
                           ORDER BY is_current DESC) = 1
