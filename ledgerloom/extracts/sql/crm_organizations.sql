-- uses: parsed_pages
SELECT page_id, fetched_at, (place - 1)::INTEGER AS "position",
       organization ->> 'name' AS societyName,
       organization ->> 'cf_society_id' AS societyId,
       organization ->> 'cf_status' AS company_status,
       organization ->> 'cf_golive' AS company_golive,
       organization ->> 'cf_signature' AS signature,
       organization ->> 'cf_fin_contrat' AS fin_contrat,
       organization ->> 'cf_awarde' AS awarde,
       organization ->> '$.cf_account.name' AS account,
       organization ->> 'cf_churn' AS churn
FROM (SELECT page_id, fetched_at, unnest(elements) AS organization, generate_subscripts(elements, 1) AS place
      FROM parsed_pages)
WHERE json_type(organization) = 'OBJECT'
