-- uses: rated_companies
SELECT _id AS societyId, 'flight' AS kind, place::INTEGER AS place, entry.vendor AS vendor, entry.type AS code_type,
       entry.value AS code
FROM (SELECT _id, unnest(settings.flight.sabre) AS entry, generate_subscripts(settings.flight.sabre, 1) AS place
      FROM rated_companies)
UNION ALL
SELECT _id, 'corporate', generate_subscripts(map_keys(corporateCodes), 1)::INTEGER, unnest(map_keys(corporateCodes)),
       NULL, unnest(map_values(corporateCodes))
FROM rated_companies
UNION ALL
SELECT _id, 'hotel', 1, NULL, NULL, settings.hotel.SAB FROM rated_companies WHERE settings.hotel.SAB IS NOT NULL
