SELECT _id, billingId, type, createdAt, price.amount AS amount,
       date_trunc('month', timezone('UTC', createdAt))::DATE AS year_month,
       year(year_month - INTERVAL 9 MONTH) || '-' || year(year_month + INTERVAL 3 MONTH) AS fiscal_year
FROM bills
WHERE type IN ('receipt', 'credit', 'unitary')
