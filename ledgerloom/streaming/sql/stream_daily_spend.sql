-- uses: billable_rows
WITH daily AS (
    SELECT timezone('UTC', createdAt)::DATE AS bill_date, type, count(*) AS bill_count,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
    FROM billable_rows WHERE year_month >= DATE '2024-10-01' GROUP BY ALL
)
SELECT d.*, sum(w.bill_count)::BIGINT AS week_count, sum(w.total_amount)::DECIMAL(28, 2) AS week_amount
FROM daily d JOIN daily w ON w.type = d.type AND w.bill_date BETWEEN d.bill_date - 6 AND d.bill_date
GROUP BY ALL
