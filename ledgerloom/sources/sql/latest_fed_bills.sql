-- uses: bill_feed
SELECT _id, billingId, type, createdAt, amount, landed_at, count(*) OVER (PARTITION BY _id) AS deliveries
FROM bill_feed
WHERE verdict = 'loaded'
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY landed_at DESC, line_id DESC) = 1
