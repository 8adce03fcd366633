-- uses: fiscal_month_labels
WITH dated AS (
    SELECT * FROM consumption_history JOIN fiscal_month_labels ON month_number = month(year_month)
)
SELECT row_ord, 'missing_key' AS problem FROM consumption_history
WHERE year_month IS NULL
   OR '' IN (coalesce(raison, ''), coalesce(billingId, ''), coalesce(societyName, ''), coalesce(companyId, ''))
UNION ALL SELECT row_ord, 'missing_measure' FROM consumption_history WHERE totalAmount IS NULL OR "count" IS NULL
UNION ALL SELECT row_ord, 'not_month_start' FROM dated WHERE day(year_month) <> 1
UNION ALL SELECT row_ord, 'wrong_month' FROM dated
          WHERE month IS DISTINCT FROM month(year_month) OR year IS DISTINCT FROM year(year_month)
UNION ALL SELECT row_ord, 'wrong_range' FROM dated
          WHERE "range" IS DISTINCT FROM
                year(year_month - INTERVAL 9 MONTH) || '-' || year(year_month + INTERVAL 3 MONTH)
UNION ALL SELECT row_ord, 'wrong_label' FROM dated WHERE month_labels IS DISTINCT FROM label
