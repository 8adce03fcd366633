-- uses: full_run
SELECT step_no, step, CASE WHEN step_no <= 5 THEN 1 ELSE 2 END AS attempt, row_count, total_amount FROM full_run
