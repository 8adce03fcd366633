SELECT * FROM consumption_history
QUALIFY row_ord = max(row_ord) OVER (
    PARTITION BY raison, year_month, month, year, billingId, "range", societyName, companyId)
