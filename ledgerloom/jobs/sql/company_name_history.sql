-- uses: society_feed
WITH observations AS (
    SELECT _id AS societyId, name FROM societies
    UNION ALL BY NAME
    SELECT societyId, name, landed_at, line_id FROM society_feed WHERE verdict = 'loaded'
), starts AS (
    SELECT * FROM observations
    WINDOW observed AS (PARTITION BY societyId ORDER BY landed_at NULLS FIRST, line_id)
    QUALIFY row_number() OVER observed = 1 OR name IS DISTINCT FROM lag(name) OVER observed
)
SELECT societyId, (row_number() OVER versions)::INTEGER AS version, name, landed_at AS valid_from,
       lead(landed_at) OVER versions AS valid_to, lead(societyId) OVER versions IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY societyId ORDER BY landed_at NULLS FIRST, line_id)
