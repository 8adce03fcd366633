-- uses: consumption_ledger, refresh_ledger
WITH earlier AS (
    SELECT struct_pack(raison, year_month, month, year, billingId, "range", societyName, companyId) AS ledger_key,
           totalAmount AS old_amount, "count" AS old_count, true AS in_old
    FROM consumption_ledger
), later AS (
    SELECT struct_pack(raison, year_month, month, year, billingId, "range", societyName, companyId) AS ledger_key,
           totalAmount AS new_amount, "count" AS new_count, true AS in_new
    FROM refresh_ledger
)
SELECT unnest(ledger_key),
       CASE WHEN in_old IS NULL THEN 'insert' WHEN in_new IS NULL THEN 'delete' ELSE 'update' END AS change,
       old_amount, old_count, new_amount, new_count
FROM earlier FULL JOIN later USING (ledger_key)
WHERE in_old IS NULL OR in_new IS NULL OR old_amount IS DISTINCT FROM new_amount OR old_count IS DISTINCT FROM new_count
