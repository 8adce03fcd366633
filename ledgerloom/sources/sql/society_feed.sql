WITH documents AS (
    SELECT line_id, landed_at,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS doc
    FROM society_export
), checked AS (
    SELECT *,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN regexp_full_match(doc ->> '$._id."$oid"', '[0-9a-fA-F]{24}') THEN 'loaded'
                ELSE 'no_id' END AS verdict
    FROM documents
)
SELECT line_id, landed_at, verdict,
       doc ->> '$.name' AS name,
       lower(doc ->> '$._id."$oid"') AS societyId,
       doc ->> '$.id' AS id,
       replace(doc ->> '$.name', '+Simple', 'Plus Simple') AS societyName,
       CASE WHEN json_type(doc, '$.status') LIKE '%BIGINT' THEN TRY_CAST(doc ->> '$.status' AS INTEGER) END AS status,
       TRY_CAST(coalesce(doc ->> '$.sub_price."$numberDecimal"', (doc -> '$.sub_price')::VARCHAR) AS DECIMAL(18, 2))
           AS sub_price,
       doc ->> '$.fceCode' AS fceCode,
       coalesce(TRY_CAST(doc ->> '$.createdAt."$date"' AS TIMESTAMPTZ),
                timezone('UTC', epoch_ms(TRY_CAST(doc ->> '$.createdAt."$date"."$numberLong"' AS BIGINT))))
                    AS createdAt,
       doc ->> '$.salesName' AS salesName,
       CASE WHEN json_type(doc, '$.fullVoucher') = 'BOOLEAN' THEN (doc ->> '$.fullVoucher') = 'true' END AS fullVoucher,
       list_any_value(json_extract_string(doc, '$.settings.subscriptions[*].name')) AS pack_name,
       list_any_value([TRY_CAST(coalesce(amount ->> '$."$numberDecimal"', amount::VARCHAR) AS DECIMAL(18, 2))
                       FOR amount IN json_extract(doc, '$.settings.subscriptions[*].price.amount')]) AS pack_price,
       doc ->> '$.settings.flight.bluebizz' AS bluebizz,
       CASE WHEN json_type(doc, '$.settings.config.ssoConnect') = 'BOOLEAN'
            THEN (doc ->> '$.settings.config.ssoConnect') = 'true' END AS ssoConnect,
       CASE WHEN json_type(doc, '$.billings') = 'ARRAY' THEN json_array_length(doc, '$.billings')::INTEGER END
           AS entity_count,
       CASE WHEN json_type(doc, '$.settings.flight.sabre') = 'ARRAY'
            THEN json_array_length(doc, '$.settings.flight.sabre')::INTEGER END AS airline_code_count,
       CASE WHEN json_type(doc, '$.corporateCodes') = 'OBJECT' THEN len(json_keys(doc, '$.corporateCodes'))::INTEGER END
           AS corporate_code_count
FROM checked WHERE verdict = 'loaded'
UNION ALL BY NAME
SELECT line_id, landed_at, verdict FROM checked WHERE verdict <> 'loaded'
