SELECT row_ord, year_month,
       CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS stated_month
FROM consumption_history
