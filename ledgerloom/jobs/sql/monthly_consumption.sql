-- uses: billable_rows, owned_billings
SELECT replace(e.name, '+Simple', 'Plus Simple') AS societyName, e.companyId, e.raison, b.year_month,
       month(b.year_month)::INTEGER AS month, year(b.year_month)::INTEGER AS year, b.billingId,
       coalesce(sum(b.amount), 0)::DECIMAL(28, 2) AS totalAmount, count(*) AS "count",
       CASE WHEN b.year_month < DATE '2025-10-01' THEN b.fiscal_year END AS "range"
FROM billable_rows b JOIN owned_billings e ON b.billingId = e.id
WHERE b.year_month >= DATE '2024-10-01' AND e.raison IS NOT NULL AND e.name IS NOT NULL
GROUP BY ALL
