-- uses: latest_fed_bills
-- However the rows arrive, the stream ends up with the batch result.
SELECT * FROM latest_fed_bills
