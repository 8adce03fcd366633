-- uses: billable_rows, owned_billings, crm_current_accounts
SELECT societyId, societyName, account, last_bill_at,
       (DATE '2026-01-01' - timezone('UTC', last_bill_at)::DATE)::INTEGER AS idle_days
FROM crm_current_accounts
LEFT JOIN (SELECT e.societyId, max(b.createdAt) AS last_bill_at
           FROM billable_rows b JOIN owned_billings e ON e.id = b.billingId
           WHERE b.year_month < DATE '2026-01-01' GROUP BY ALL) USING (societyId)
WHERE company_status = 'ACTIF' AND societyId IN (SELECT _id FROM societies)
  AND (last_bill_at IS NULL OR last_bill_at < TIMESTAMPTZ '2025-10-01 00:00:00+00')
