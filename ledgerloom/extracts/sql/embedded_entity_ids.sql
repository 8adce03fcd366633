SELECT societyId, entity._id AS entity_id, entity.raison AS raison, entity.status AS status
FROM (SELECT s._id AS societyId, unnest(s.billings) AS entity FROM societies s)
