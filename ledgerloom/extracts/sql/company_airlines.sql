SELECT societyId,
       CASE WHEN vendors IS NOT NULL THEN replace(coalesce(array_to_string(vendors, ', '), ''), '''', '') END AS flights
FROM (SELECT _id AS societyId, [code.vendor FOR code IN settings.flight.sabre] AS vendors FROM societies)
