-- uses: bill_feed
SELECT * EXCLUDE (landed_at) FROM bill_feed
