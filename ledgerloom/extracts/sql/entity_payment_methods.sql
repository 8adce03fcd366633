SELECT societyId, entity._id AS entity_id,
       CASE WHEN card IS NOT NULL THEN 'carte logée' WHEN entity.mandatId IS NOT NULL THEN 'mandat' ELSE 'virement' END
           AS payment
FROM (SELECT s._id AS societyId, s.settings.amex.cardHolderName AS card, unnest(s.billings) AS entity FROM societies s)
