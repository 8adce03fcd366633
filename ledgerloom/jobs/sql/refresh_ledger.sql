-- uses: upsert_bills, owned_billings, fiscal_month_labels
WITH corrected AS (
    SELECT *, date_trunc('month', timezone('UTC', createdAt))::DATE AS year_month
    FROM upsert_bills WHERE type IN ('receipt', 'credit', 'unitary')
), recomputed AS (
    SELECT e.raison, b.year_month, month(b.year_month)::INTEGER AS month, year(b.year_month)::INTEGER AS year,
           b.billingId, '2024-2025' AS "range", min(e.shown) AS societyName,
           first(e.companyId ORDER BY e.shown NULLS FIRST, e.companyId) AS companyId,
           coalesce(sum(b.amount), 0) AS totalAmount, count(*) AS "count", m.label AS month_labels
    FROM corrected b
    JOIN (SELECT *, nullif(replace(name, '+Simple', 'Plus Simple'), '') AS shown FROM owned_billings) e
      ON b.billingId = e.id
    JOIN fiscal_month_labels m ON m.month_number = month(b.year_month)
    WHERE b.year_month BETWEEN DATE '2024-10-01' AND DATE '2025-09-01'
      AND e.name IS NOT NULL AND e.raison <> '' AND b.billingId <> ''
    GROUP BY e.raison, b.year_month, b.billingId, m.label
)
SELECT * EXCLUDE (row_ord) REPLACE (totalAmount::DECIMAL(28, 2) AS totalAmount)
FROM (SELECT * FROM consumption_history UNION ALL BY NAME SELECT * FROM recomputed)
QUALIFY row_number() OVER (PARTITION BY raison, year_month, month, year, billingId, "range", societyName, companyId
                           ORDER BY row_ord DESC NULLS FIRST) = 1
