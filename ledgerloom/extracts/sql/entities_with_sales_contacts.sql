-- uses: owned_billings, company_base
SELECT e.* EXCLUDE (address, name), b.* EXCLUDE (societyId, id, status)
FROM owned_billings e JOIN company_base b ON b.societyId = e.societyId
