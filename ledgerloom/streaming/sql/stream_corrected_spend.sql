-- uses: latest_fed_bills
SELECT billingId, date_trunc('month', timezone('UTC', createdAt))::DATE AS year_month, count(*) AS bill_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM latest_fed_bills
WHERE type IN ('receipt', 'credit', 'unitary') AND createdAt >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
GROUP BY ALL
