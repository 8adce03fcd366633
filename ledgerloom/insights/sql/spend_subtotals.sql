-- uses: consumption_ledger
SELECT CASE grouping("range", companyId, billingId)
            WHEN 7 THEN 'total' WHEN 3 THEN 'range' WHEN 1 THEN 'company' ELSE 'entity' END AS level,
       "range", companyId, billingId, coalesce(sum(totalAmount), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum("count"), 0)::BIGINT AS bill_count, count(DISTINCT billingId) AS entity_count
FROM consumption_ledger
GROUP BY ROLLUP ("range", companyId, billingId)
