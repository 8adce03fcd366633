SELECT * FROM consumption_history ORDER BY year NULLS FIRST, month NULLS FIRST, row_ord
