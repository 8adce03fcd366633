-- uses: ranked_ledger_lines
SELECT raison, year_month, month, year, billingId, "range", societyName, companyId, totalAmount, "count", month_labels
FROM ranked_ledger_lines
WHERE standing = 1
