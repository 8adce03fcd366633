-- uses: billable_rows, owned_billings
SELECT e.raison, e.companyId, b.billingId, b.type, year(b.year_month)::INTEGER AS year,
       month(b.year_month)::INTEGER AS month, e.name AS societyName,
       coalesce(sum(b.amount), 0)::DECIMAL(28, 2) AS totalAmount, count(*) AS "count"
FROM billable_rows b JOIN owned_billings e ON b.billingId = e.id
WHERE b.year_month >= DATE '2024-10-01'
GROUP BY ALL
