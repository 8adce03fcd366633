-- uses: ranked_ledger_lines
SELECT row_ord, billingId, companyId, year_month,
       CASE WHEN winner_is_current THEN 'current' ELSE 'history' END AS replaced_by,
       totalAmount AS old_amount, winner_amount::DECIMAL(28, 2) AS new_amount,
       (winner_amount - totalAmount)::DECIMAL(28, 2) AS difference
FROM ranked_ledger_lines
WHERE standing > 1
