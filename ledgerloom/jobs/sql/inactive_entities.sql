-- uses: owned_billings
SELECT _id, name, raison, address.label AS address, status FROM owned_billings WHERE status = 'unactive'
