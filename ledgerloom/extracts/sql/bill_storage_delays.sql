SELECT _id, billingId, type, createdAt, price.amount AS amount,
       to_timestamp(TRY_CAST('0x' || regexp_extract(_id, '^[0-9a-fA-F]{8}') AS BIGINT)) AS stored_at,
       (timezone('UTC', stored_at)::DATE - timezone('UTC', createdAt)::DATE)::INTEGER AS days_late
FROM bills
