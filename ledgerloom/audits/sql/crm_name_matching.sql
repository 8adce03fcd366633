-- uses: crm_portfolio
WITH names AS (
    SELECT DISTINCT NULL AS societyId, societyName AS name
    FROM crm_portfolio p ANTI JOIN societies s ON s._id = p.societyId
    UNION ALL
    SELECT _id, name FROM societies
), gram_sets AS (
    SELECT societyId, name, list_distinct([substr(plain, place, 3) FOR place IN range(1, length(plain) - 1)]) AS grams
    FROM (SELECT *, trim(regexp_replace(lower(name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS plain FROM names)
), occurrences AS (
    SELECT societyId, name, len(grams) AS size, unnest(grams) AS gram FROM gram_sets
)
SELECT account.name AS crm_name, company.societyId, company.name,
       count(*) / (account.size + company.size - count(*)) AS similarity
FROM occurrences account JOIN occurrences company USING (gram)
WHERE account.societyId IS NULL AND company.societyId IS NOT NULL
GROUP BY account.name, account.size, company.societyId, company.name, company.size
HAVING similarity >= 0.7
