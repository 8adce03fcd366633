-- uses: billable_rows, owned_billings
-- Conformed spend of every month, without cutoff or fiscal bounds.
SELECT e.raison, b.year_month, month(b.year_month)::INTEGER AS month, year(b.year_month)::INTEGER AS year,
       b.billingId, b.fiscal_year AS "range",
       min(e.shown) AS societyName,
       first(e.companyId ORDER BY e.shown NULLS FIRST, e.companyId) AS companyId,
       coalesce(sum(b.amount), 0)::DECIMAL(28, 2) AS totalAmount,
       count(*) AS "count",
       ['04-janvier', '05-février', '06-mars', '07-avril', '08-mai', '09-juin', '10-juillet', '11-août',
        '12-septembre', '01-octobre', '02-novembre', '03-décembre'][month(b.year_month)] AS month_labels
FROM billable_rows b
JOIN (SELECT *, nullif(replace(name, '+Simple', 'Plus Simple'), '') AS shown FROM owned_billings) e
  ON b.billingId = e.id
WHERE b.createdAt IS NOT NULL AND e.name IS NOT NULL AND e.raison <> '' AND b.billingId <> ''
GROUP BY e.raison, b.year_month, b.billingId, b.fiscal_year
