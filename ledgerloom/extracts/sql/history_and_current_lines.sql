-- uses: ranked_ledger_lines
SELECT * EXCLUDE (standing, winner_is_current, winner_amount) FROM ranked_ledger_lines
