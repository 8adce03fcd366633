SELECT _id, billingId, type, createdAt, price.amount AS amount FROM bills WHERE type IN ('receipt', 'credit', 'unitary')
