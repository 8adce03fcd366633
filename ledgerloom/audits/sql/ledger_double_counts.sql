-- uses: consumption_ledger, ledger_by_entity_key
SELECT raison, billingId, year_month, count(*) AS row_count,
       count(DISTINCT [l.societyName]) AS name_count, count(DISTINCT [l.companyId]) AS company_count,
       coalesce(sum(l.totalAmount), 0)::DECIMAL(28, 2) AS total_amount,
       (coalesce(sum(l.totalAmount), 0) - coalesce(any_value(k.totalAmount), 0))::DECIMAL(28, 2) AS excess_amount
FROM consumption_ledger l JOIN ledger_by_entity_key k USING (raison, billingId, year_month)
GROUP BY ALL
HAVING count(*) > 1
