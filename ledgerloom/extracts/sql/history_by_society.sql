SELECT * RENAME (companyId AS societyId) FROM consumption_history
