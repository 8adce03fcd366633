SELECT _id AS societyId,
       to_json([pack.name FOR pack IN settings.subscriptions IF pack.name IS NOT NULL])::VARCHAR AS packs
FROM societies
