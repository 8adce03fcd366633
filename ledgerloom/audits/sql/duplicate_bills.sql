-- uses: billable_rows
SELECT _id, billingId, type, createdAt, amount,
       min(_id) OVER (PARTITION BY billingId, type, createdAt, amount) AS original_id
FROM billable_rows
WHERE billingId IS NOT NULL AND createdAt IS NOT NULL AND amount IS NOT NULL
QUALIFY _id <> original_id
