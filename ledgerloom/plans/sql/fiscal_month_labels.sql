SELECT * FROM (VALUES
    (10, '01-octobre'), (11, '02-novembre'), (12, '03-décembre'), (1, '04-janvier'), (2, '05-février'), (3, '06-mars'),
    (4, '07-avril'), (5, '08-mai'), (6, '09-juin'), (7, '10-juillet'), (8, '11-août'), (9, '12-septembre')
) AS labels (month_number, label)
