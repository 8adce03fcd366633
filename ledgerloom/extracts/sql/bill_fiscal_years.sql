-- uses: bill_calendar_months
SELECT _id, CASE WHEN first_year BETWEEN 2021 AND 2024 THEN first_year || '-' || (first_year + 1) END AS "range"
FROM (SELECT _id, CASE WHEN month >= 10 THEN year ELSE year - 1 END AS first_year FROM bill_calendar_months)
