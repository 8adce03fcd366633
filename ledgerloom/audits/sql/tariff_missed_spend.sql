-- uses: consumption_ledger, negotiated_rates
SELECT r.societyId, l.societyName AS ledger_name, r.societyName AS rate_name, count(*) AS row_count,
       coalesce(sum(l.totalAmount), 0)::DECIMAL(28, 2) AS total_amount,
       min(l.year_month) AS first_month, max(l.year_month) AS last_month
FROM consumption_ledger l JOIN negotiated_rates r ON r.societyId = l.companyId
WHERE upper(replace(l.societyName, 'ß', 'ss')) IS DISTINCT FROM r.societyName
GROUP BY ALL
