-- uses: consumption_ledger, crm_portfolio
SELECT p.societyId, ledger_rows, crm_rows, ledger_rows * crm_rows AS joined_rows,
       amount::DECIMAL(28, 2) AS ledger_amount, (amount * (crm_rows - 1))::DECIMAL(28, 2) AS excess_amount
FROM (SELECT companyId, count(*) AS ledger_rows, coalesce(sum(totalAmount), 0) AS amount
      FROM consumption_ledger GROUP BY ALL) l
JOIN (SELECT societyId, count(*) AS crm_rows FROM crm_portfolio GROUP BY ALL) p
  ON l.companyId IS NOT DISTINCT FROM p.societyId
WHERE crm_rows > 1
