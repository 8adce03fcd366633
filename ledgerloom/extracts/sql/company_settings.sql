SELECT _id AS societyId, settings.flight.bluebizz AS bluebizz, settings.config.ssoConnect AS ssoConnect,
       settings.hotel.SAB AS hotel, settings.amex.cardHolderName AS amex
FROM societies
