SELECT _id AS societyId, settings.subscriptions[1].name AS first_pack,
       [pack.name FOR pack IN settings.subscriptions IF pack.name IS NOT NULL][1] AS pack_name
FROM societies
