SELECT date_trunc('month', timezone('UTC', createdAt))::DATE AS year_month, count(*) AS bill_count,
       coalesce(sum(price.amount), 0)::DECIMAL(28, 2) AS total_amount, min(createdAt) AS first_at,
       max(createdAt) AS last_at
FROM bills
GROUP BY ALL
