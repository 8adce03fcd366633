-- uses: owned_billings
SELECT * EXCLUDE (address) FROM owned_billings
