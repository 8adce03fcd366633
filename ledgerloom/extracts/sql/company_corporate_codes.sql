SELECT societyId,
       CASE WHEN codes IS NOT NULL THEN replace(coalesce(array_to_string(codes, ', '), ''), '''', '') END
           AS corporateCodes
FROM (SELECT _id AS societyId,
             [entry.key || ': ' || coalesce(entry.value, 'None') FOR entry IN map_entries(corporateCodes)] AS codes
      FROM societies)
