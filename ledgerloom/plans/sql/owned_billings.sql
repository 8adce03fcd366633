SELECT e.*, s._id AS societyId, s.name
FROM billings e JOIN societies s ON lower(e.companyId) = s._id
WHERE regexp_full_match(e.companyId, '[0-9a-fA-F]{24}')
