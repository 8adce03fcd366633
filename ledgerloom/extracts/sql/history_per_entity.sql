-- uses: fiscal_month_labels
SELECT raison, year_month, month, year, billingId, "range", min(name) AS societyName,
       first(company ORDER BY name NULLS FIRST, company) FILTER (company IS NOT NULL) AS companyId,
       coalesce(sum(totalAmount), 0)::DECIMAL(28, 2) AS totalAmount, coalesce(sum("count"), 0)::BIGINT AS "count",
       any_value(label) AS month_labels
FROM (SELECT *, nullif(societyName, '') AS name, nullif(companyId, '') AS company FROM consumption_history)
LEFT JOIN fiscal_month_labels ON month_number = month
WHERE raison <> '' AND billingId <> '' AND year_month IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
  AND "range" IS NOT NULL
GROUP BY raison, year_month, month, year, billingId, "range"
