-- uses: conformed_consumption
-- History and current rows together; the row of standing 1 wins its key.
SELECT * REPLACE (totalAmount::DECIMAL(28, 2) AS totalAmount),
       row_number() OVER same_key AS standing,
       first_value(is_current) OVER same_key AS winner_is_current,
       first_value(totalAmount) OVER same_key AS winner_amount
FROM (SELECT *, false AS is_current FROM consumption_history
      UNION ALL BY NAME
      SELECT *, true AS is_current FROM conformed_consumption)
WINDOW same_key AS (PARTITION BY raison, year_month, month, year, billingId, "range", societyName, companyId
                    ORDER BY is_current DESC, row_ord DESC)
