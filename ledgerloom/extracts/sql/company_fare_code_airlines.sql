SELECT societyId, len(vendors)::INTEGER AS codes,
       CASE WHEN vendors IS NOT NULL THEN replace(coalesce(array_to_string(vendors, ', '), ''), '''', '') END
           AS airlines
FROM (SELECT _id AS societyId, [code.vendor FOR code IN settings.flight.sabre IF code.type = 'FareCode'] AS vendors
      FROM societies)
