-- uses: billable_rows, company_groups
SELECT group_id, fiscal_year AS "range", group_size, count(*) AS bill_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM billable_rows
JOIN (SELECT DISTINCT id, group_id, group_size FROM owned_billings JOIN company_groups USING (societyId))
  ON id = billingId
WHERE createdAt IS NOT NULL AND billingId <> ''
GROUP BY ALL
