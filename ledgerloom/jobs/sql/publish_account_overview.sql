-- uses: account_overview
SELECT raison, year_month, month, year, billingId, "range", societyName, societyId, totalAmount, "count", month_labels,
       id, status, sub_price, fceCode, createdAt, salesName, fullVoucher, pack_name, pack_price, bluebizz, ssoConnect,
       societyName_crm, company_status, company_golive, signature, fin_contrat, awarde, account, churn
FROM (
    SELECT totalAmount, sub_price, coalesce(COLUMNS(* EXCLUDE (totalAmount, sub_price))::VARCHAR, '')
    FROM (SELECT * REPLACE (strftime(timezone('UTC', createdAt), '%Y-%m-%d %H:%M:%S.%g') AS createdAt,
                            CASE fullVoucher WHEN true THEN 'True' WHEN false THEN 'False' END AS fullVoucher,
                            CASE ssoConnect WHEN true THEN 'True' WHEN false THEN 'False' END AS ssoConnect)
          FROM account_overview)
)
