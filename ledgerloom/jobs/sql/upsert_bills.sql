-- uses: latest_fed_bills
SELECT _id, billingId, type, createdAt, price.amount AS amount, 'kept' AS origin
FROM bills ANTI JOIN latest_fed_bills USING (_id)
UNION ALL
SELECT _id, billingId, type, createdAt, amount,
       CASE WHEN _id IN (SELECT b._id FROM bills b) THEN 'updated' ELSE 'inserted' END
FROM latest_fed_bills
