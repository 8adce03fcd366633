-- uses: billable_rows
SELECT billingId, year_month, type, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS totalAmount, count(*) AS "count"
FROM billable_rows
WHERE year_month >= DATE '2024-10-01'
GROUP BY ALL
