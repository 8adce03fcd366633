WITH charges AS (
    SELECT _id, billingId, createdAt, price.amount AS amount
    FROM bills WHERE type IN ('receipt', 'unitary') AND price.amount > 0
), medians AS (
    SELECT billingId, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM charges GROUP BY billingId HAVING count(*) >= 20
)
SELECT * FROM charges JOIN medians USING (billingId) WHERE amount > 10 * median_amount::DECIMAL(28, 2)
