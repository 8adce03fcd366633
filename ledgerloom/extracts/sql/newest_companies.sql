-- uses: company_base
SELECT societyId, societyName, createdAt FROM company_base ORDER BY createdAt DESC NULLS LAST, societyId
