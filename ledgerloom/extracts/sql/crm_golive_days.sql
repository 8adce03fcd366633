-- uses: crm_organizations
SELECT page_id, "position", company_golive AS typed, left(company_golive, 10) AS shown FROM crm_organizations
