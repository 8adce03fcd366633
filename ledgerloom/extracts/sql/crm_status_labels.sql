-- uses: crm_account_versions
SELECT page_id, "position", o.company_status AS code, v.company_status AS label
FROM crm_organizations o JOIN crm_account_versions v USING (page_id, "position")
