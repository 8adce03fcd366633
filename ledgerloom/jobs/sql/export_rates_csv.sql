-- uses: negotiated_rates
SELECT nullif(COLUMNS(*), '') FROM negotiated_rates
