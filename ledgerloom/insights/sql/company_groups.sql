-- uses: owned_billings, billing_entities
WITH RECURSIVE holdings AS (
    SELECT societyId, 'entity' AS kind, id AS shared FROM owned_billings WHERE id <> ''
    UNION
    SELECT societyId, 'mandate', mandatId FROM billing_entities WHERE mandatId <> ''
), spokes AS (
    SELECT societyId, min(societyId) OVER (PARTITION BY kind, shared) AS hub FROM holdings
), links (here, there) AS (
    SELECT societyId, hub FROM spokes UNION SELECT hub, societyId FROM spokes
), reached (origin, societyId) AS (
    SELECT _id, _id FROM societies
    UNION
    SELECT origin, there FROM reached JOIN links ON here = societyId WHERE there > origin
)
SELECT societyId, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT societyId, min(origin) AS group_id FROM reached GROUP BY societyId)
