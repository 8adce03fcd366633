-- uses: ranked_ledger_lines
SELECT raison, year_month, month, year, billingId, "range", societyName, companyId, totalAmount, "count", month_labels
FROM ranked_ledger_lines
QUALIFY row_number() OVER (PARTITION BY raison, billingId, year_month ORDER BY is_current DESC, row_ord DESC) = 1
