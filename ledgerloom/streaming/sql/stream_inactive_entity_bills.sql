-- uses: billable_rows
SELECT _id, billingId, type, createdAt, amount
FROM billable_rows b
WHERE year_month >= DATE '2024-10-01'
  AND EXISTS (SELECT 1 FROM billings e WHERE e.id = b.billingId)
  AND NOT EXISTS (SELECT 1 FROM billings e WHERE e.id = b.billingId AND e.status IS DISTINCT FROM 'unactive')
