-- uses: crm_account_versions
SELECT * EXCLUDE (page_id, fetched_at, "position") FROM crm_account_versions
