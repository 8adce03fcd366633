WITH collection AS (
    SELECT lower(companyId) AS societyId, _id AS entity_id, raison, address.label AS address, status FROM billings
), embedded AS (
    SELECT societyId, entity._id AS entity_id, entity.raison AS raison, entity.address.label AS address,
           entity.status AS status
    FROM (SELECT s._id AS societyId, unnest(s.billings) AS entity, generate_subscripts(s.billings, 1) AS place
          FROM societies s)
    WHERE entity._id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY societyId, entity._id ORDER BY place) = 1
), paired AS (
    SELECT societyId, entity_id, c, e FROM collection c JOIN embedded e USING (societyId, entity_id)
)
SELECT societyId, entity_id, 'only_collection' AS problem
FROM collection ANTI JOIN embedded USING (societyId, entity_id)
UNION ALL SELECT societyId, entity_id, 'only_embedded' FROM embedded ANTI JOIN collection USING (societyId, entity_id)
UNION ALL SELECT societyId, entity_id, 'raison' FROM paired WHERE c.raison IS DISTINCT FROM e.raison
UNION ALL SELECT societyId, entity_id, 'address' FROM paired WHERE c.address IS DISTINCT FROM e.address
UNION ALL SELECT societyId, entity_id, 'status' FROM paired WHERE c.status IS DISTINCT FROM e.status
