-- uses: society_feed
SELECT * EXCLUDE (landed_at, name) FROM society_feed
