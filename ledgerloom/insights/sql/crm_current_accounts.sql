-- uses: crm_account_versions
SELECT societyId, societyName, company_status, account,
       TRY_CAST(regexp_extract(COLUMNS(['company_golive', 'signature', 'fin_contrat', 'awarde', 'churn']),
                               '^\d{4}-\d\d-\d\d') AS DATE),
       count(*) OVER (PARTITION BY societyId) AS crm_rows
FROM crm_account_versions
WHERE societyId <> ''
QUALIFY row_number() OVER (PARTITION BY societyId ORDER BY fetched_at DESC, page_id DESC, "position" DESC) = 1
