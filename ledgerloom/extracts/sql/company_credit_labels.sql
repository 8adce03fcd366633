-- uses: negotiated_rates
SELECT societyId, "full", CASE "full" WHEN 'True' THEN 'Plein Credit' WHEN '' THEN '-' ELSE "full" END AS label
FROM negotiated_rates
