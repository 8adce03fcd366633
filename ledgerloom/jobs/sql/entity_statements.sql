-- uses: bill_outcomes
SELECT _id, billingId, row_number() OVER so_far AS line_no, type, createdAt, year_month, amount,
       sum(coalesce(amount, 0)) OVER (PARTITION BY billingId, year_month ORDER BY createdAt, _id)::DECIMAL(28, 2)
           AS month_to_date,
       sum(coalesce(amount, 0)) OVER so_far::DECIMAL(28, 2) AS year_to_date
FROM (SELECT *, date_trunc('month', timezone('UTC', createdAt))::DATE AS year_month FROM bill_outcomes)
WHERE outcome = 'reported'
WINDOW so_far AS (PARTITION BY billingId ORDER BY createdAt, _id)
