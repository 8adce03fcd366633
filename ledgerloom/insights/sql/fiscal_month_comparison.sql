-- uses: consumption_ledger, fiscal_month_labels
WITH spend AS (
    SELECT companyId, date_trunc('month', year_month)::DATE AS first_day, sum(totalAmount) AS amount
    FROM consumption_ledger
    WHERE companyId IS NOT NULL AND year_month BETWEEN DATE '2023-10-01' AND DATE '2025-09-30'
    GROUP BY ALL
), grid AS (
    SELECT companyId,
           unnest(generate_series(DATE '2024-10-01', DATE '2025-09-01', INTERVAL 1 MONTH))::DATE AS year_month
    FROM (SELECT DISTINCT companyId FROM spend)
), compared AS (
    SELECT g.companyId, g.year_month, m.label AS month_labels,
           coalesce(this.amount, 0)::DECIMAL(28, 2) AS amount,
           coalesce(earlier.amount, 0)::DECIMAL(28, 2) AS prior_amount,
           coalesce(sum(this.amount) OVER so_far, 0)::DECIMAL(28, 2) AS ytd_amount,
           coalesce(sum(earlier.amount) OVER so_far, 0)::DECIMAL(28, 2) AS prior_ytd_amount
    FROM grid g
    JOIN fiscal_month_labels m ON m.month_number = month(g.year_month)
    LEFT JOIN spend this ON this.companyId = g.companyId AND this.first_day = g.year_month
    LEFT JOIN spend earlier ON earlier.companyId = g.companyId AND earlier.first_day = g.year_month - INTERVAL 1 YEAR
    WINDOW so_far AS (PARTITION BY g.companyId ORDER BY g.year_month)
)
SELECT *, CASE WHEN prior_ytd_amount > 0 THEN (ytd_amount - prior_ytd_amount)::DOUBLE / prior_ytd_amount::DOUBLE END
              AS ytd_growth
FROM compared
