-- uses: history_with_companies
SELECT * EXCLUDE (societyName_x, societyName_y) FROM history_with_companies
