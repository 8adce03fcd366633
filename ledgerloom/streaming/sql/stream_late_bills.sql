-- uses: billable_rows
SELECT year_month, coalesce(greatest(date_diff('month', year_month, stored_at), 0), 0)::INTEGER AS months_late,
       count(*) AS bill_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (SELECT *, epoch_ms(1000 * TRY_CAST('0x' || regexp_extract(_id, '^[0-9a-fA-F]{8}') AS BIGINT)) AS stored_at
      FROM billable_rows WHERE createdAt IS NOT NULL)
GROUP BY ALL
