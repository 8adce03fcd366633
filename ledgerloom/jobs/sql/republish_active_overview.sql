-- uses: publish_account_overview
SELECT * FROM publish_account_overview WHERE company_status = 'ACTIF'
