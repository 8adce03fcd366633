-- uses: load_history_csv, fiscal_month_labels
WITH lines AS (
    SELECT *, 'archive' AS source, line_id AS source_line FROM load_history_csv WHERE accepted
    UNION ALL BY NAME
    SELECT *, 'history' AS source, row_ord AS source_line FROM consumption_history
), dated AS (
    SELECT *, coalesce(date_trunc('month', year_month)::DATE,
                       CASE WHEN year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12
                            THEN make_date(year, month, 1) END) AS first_day,
           year(first_day) - (month(first_day) < 10)::INTEGER AS fiscal_year
    FROM lines
)
SELECT raison, first_day AS year_month, month_number AS month, year(first_day)::INTEGER AS year, billingId,
       fiscal_year || '-' || (fiscal_year + 1) AS "range", societyName, companyId, totalAmount, "count",
       label AS month_labels, source, source_line
FROM dated JOIN fiscal_month_labels ON month_number = month(first_day)
QUALIFY row_number() OVER (PARTITION BY raison, billingId, societyName, companyId, first_day
                           ORDER BY source = 'archive', source_line DESC) = 1
