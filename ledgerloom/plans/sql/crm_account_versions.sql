-- uses: crm_organizations
SELECT * REPLACE (
    CASE WHEN company_status IN ('746', '755', '763') THEN 'ACTIF'
         WHEN company_status IN ('747', '748', '751') THEN 'INACTIF'
         WHEN company_status IN ('749', '750') THEN 'TEST'
         ELSE company_status END AS company_status,
    left(company_golive, 10) AS company_golive)
FROM crm_organizations
