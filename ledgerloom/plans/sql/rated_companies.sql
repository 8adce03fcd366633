SELECT * FROM societies
WHERE status = 0 AND NOT coalesce(contains(translate(name, 'NEWRST', 'newrst'), 'newrest'), false)
