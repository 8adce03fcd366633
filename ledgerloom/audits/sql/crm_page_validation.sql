-- uses: parsed_pages
SELECT page_id, verdict, coalesce(len(listed), 0) AS organizations,
       coalesce(len([organization FOR organization IN listed IF NOT list_has_all(json_keys(organization), [
           'name', 'cf_society_id', 'cf_status', 'cf_golive', 'cf_signature', 'cf_awarde', 'cf_churn', 'cf_fin_contrat'
       ])]), 0) AS incomplete,
       body IS NOT NULL AND page_id > min(page_id) OVER (PARTITION BY body) AS repeated
FROM parsed_pages
