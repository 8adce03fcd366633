-- uses: crm_organizations
SELECT page_id, "position", coalesce(societyName, '') AS societyName, coalesce(account, '-') AS account
FROM crm_organizations
