-- uses: supplied_records
SELECT line_id, coalesce(cell['societyId'], '') AS societyId, coalesce(cell['societyName'], '') AS societyName,
       coalesce(cell['hotel'], '') AS hotel,
       coalesce(replace(regexp_replace(cell['flights'], '^\[|\]$', '', 'g'), '''', ''), '') AS flights,
       coalesce(replace(regexp_replace(cell['corporateCodes'], '^\{|\}$', '', 'g'), '''', ''), '') AS corporateCodes
FROM supplied_records
WHERE report = 'rates' AND accepted
