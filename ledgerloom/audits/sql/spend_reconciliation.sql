-- uses: bill_outcomes
SELECT date_trunc('month', timezone('UTC', createdAt))::DATE AS year_month, outcome, count(*) AS bill_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(amount * usable) FILTER (outcome = 'reported'), 0)::DECIMAL(28, 2) AS reported_amount
FROM bill_outcomes
GROUP BY ALL
