WITH documents AS (
    SELECT line_id, landed_at,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS doc
    FROM bill_export
), fields AS (
    SELECT *,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN regexp_full_match(doc ->> '$._id."$oid"', '[0-9a-fA-F]{24}') THEN 'loaded'
                ELSE 'no_id' END AS verdict,
           doc ->> '$.createdAt."$date"' AS date_text,
           TRY_CAST(doc ->> '$.createdAt."$date"."$numberLong"' AS BIGINT) AS millis,
           CASE WHEN json_type(doc, '$.price.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN doc ->> '$.price.amount'
                ELSE doc ->> '$.price.amount."$numberDecimal"' END AS amount_text
    FROM documents
)
SELECT line_id, landed_at, verdict,
       lower(doc ->> '$._id."$oid"') AS _id,
       CASE WHEN json_type(doc, '$.billingId') = 'VARCHAR' THEN doc ->> '$.billingId' END AS billingId,
       CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> '$.type' END AS type,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST(date_text AS TIMESTAMPTZ)
            WHEN millis BETWEEN -62135596800000 AND 253402300799999 THEN timezone('UTC', epoch_ms(millis)) END
                AS createdAt,
       TRY_CAST(amount_text AS DECIMAL(18, 2)) AS amount
FROM fields WHERE verdict = 'loaded'
UNION ALL BY NAME
SELECT line_id, landed_at, verdict FROM fields WHERE verdict <> 'loaded'
