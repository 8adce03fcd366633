-- uses: consumption_ledger
SELECT "range", companyId, coalesce(sum(totalAmount), 0)::DECIMAL(28, 2) AS total_amount
FROM consumption_ledger
WHERE "range" IS NOT NULL AND companyId IS NOT NULL
GROUP BY ALL
