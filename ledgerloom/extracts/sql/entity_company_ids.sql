SELECT _id, companyId, CASE WHEN regexp_full_match(companyId, '[0-9a-fA-F]{24}') THEN lower(companyId) END AS societyId
FROM billings
