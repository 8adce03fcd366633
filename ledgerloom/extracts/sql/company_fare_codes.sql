SELECT _id AS societyId,
       to_json([code.value FOR code IN settings.flight.sabre IF code.type = 'FareCode'])::VARCHAR AS fare_codes
FROM societies
