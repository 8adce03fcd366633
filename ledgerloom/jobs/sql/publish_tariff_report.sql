-- uses: tariff_report
SELECT societyId, societyName, hotel, flights, corporateCodes, "full", fareCodeValue, raison, year_month, month, year,
       billingId, "range", totalAmount, "count", month_labels, company_status, company_golive, signature, fin_contrat,
       awarde, account, churn
FROM (SELECT totalAmount, coalesce(COLUMNS(* EXCLUDE (totalAmount))::VARCHAR, '') FROM tariff_report)
