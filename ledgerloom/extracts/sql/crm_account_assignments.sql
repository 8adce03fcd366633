-- uses: crm_organizations
SELECT DISTINCT societyId, societyName, account FROM crm_organizations
