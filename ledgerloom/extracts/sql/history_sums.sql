SELECT societyName, companyId, raison, billingId, year_month,
       coalesce(sum(totalAmount), 0)::DECIMAL(28, 2) AS totalAmount, coalesce(sum("count"), 0)::BIGINT AS "count"
FROM consumption_history
WHERE COLUMNS(['societyName', 'companyId', 'raison', 'billingId', 'year_month']) IS NOT NULL
GROUP BY ALL
