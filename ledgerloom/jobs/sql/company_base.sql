SELECT _id AS societyId, id, replace(name, '+Simple', 'Plus Simple') AS societyName, status, sub_price, fceCode,
       createdAt, salesName, fullVoucher,
       [pack.name FOR pack IN settings.subscriptions IF pack.name IS NOT NULL][1] AS pack_name,
       [pack.price.amount FOR pack IN settings.subscriptions IF pack.price.amount IS NOT NULL][1] AS pack_price,
       settings.flight.bluebizz AS bluebizz, settings.config.ssoConnect AS ssoConnect
FROM societies
WHERE status = 0
