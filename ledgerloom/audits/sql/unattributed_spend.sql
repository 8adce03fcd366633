-- uses: bill_outcomes
SELECT billingId, outcome, count(*) AS bill_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       min(createdAt) AS first_at, max(createdAt) AS last_at
FROM bill_outcomes
WHERE outcome IN ('no_entity', 'no_company', 'no_name')
GROUP BY ALL
