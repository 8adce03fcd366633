-- uses: rated_companies
SELECT coalesce(COLUMNS(*), '')
FROM (
    SELECT _id AS societyId,
           upper(replace(replace(name, '+Simple', 'Plus Simple'), 'ß', 'ss')) AS societyName,
           settings.hotel.SAB AS hotel,
           replace(array_to_string([code.vendor FOR code IN settings.flight.sabre], ', '), '''', '') AS flights,
           replace(array_to_string([entry.key || ': ' || coalesce(entry.value, 'None')
                                    FOR entry IN map_entries(corporateCodes)], ', '), '''', '') AS corporateCodes,
           CASE fullVoucher WHEN true THEN 'True' WHEN false THEN 'False' END AS "full",
           [code.value FOR code IN settings.flight.sabre IF code.type = 'FareCode'][1] AS fareCodeValue
    FROM rated_companies
)
