-- uses: history_by_society, company_base
SELECT h.* RENAME (societyName AS societyName_x), b.* EXCLUDE (societyId) RENAME (societyName AS societyName_y)
FROM history_by_society h LEFT JOIN company_base b ON b.societyId = h.societyId
