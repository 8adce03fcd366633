-- uses: bill_calendar_months, fiscal_month_labels
SELECT _id, label AS month_labels FROM bill_calendar_months LEFT JOIN fiscal_month_labels ON month_number = month
