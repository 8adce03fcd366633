SELECT _id AS societyId, replace(name, '+Simple', 'Plus Simple') AS societyName, entity.raison AS raison,
       entity.address.label AS address, entity.service AS service, entity.mandatId AS mandatId,
       entity.status AS mandat_status, amex,
       CASE WHEN amex IS NOT NULL THEN 'carte logée' WHEN entity.mandatId IS NOT NULL THEN 'mandat' ELSE 'virement' END
           AS payment
FROM (SELECT s._id, s.name, s.settings.amex.cardHolderName AS amex, unnest(s.billings) AS entity FROM societies s)
