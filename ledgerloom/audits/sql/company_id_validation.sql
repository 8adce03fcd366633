-- uses: crm_portfolio
SELECT source, company_id,
       CASE WHEN company_id IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(company_id, '[0-9a-fA-F]{24}') THEN 'malformed'
            WHEN lower(company_id) NOT IN (SELECT _id FROM societies) THEN 'unknown'
            WHEN regexp_matches(company_id, '[A-F]') THEN 'upper_case' END AS problem,
       row_count
FROM (SELECT 'billings' AS source, companyId AS company_id, count(*) AS row_count FROM billings GROUP BY companyId
      UNION ALL SELECT 'history', companyId, count(*) FROM consumption_history GROUP BY companyId
      UNION ALL SELECT 'crm', societyId, count(*) FROM crm_portfolio GROUP BY societyId)
WHERE problem IS NOT NULL
