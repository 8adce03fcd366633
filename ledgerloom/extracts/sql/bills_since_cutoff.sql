SELECT _id, billingId, type, createdAt, price.amount AS amount
FROM bills
WHERE createdAt >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
