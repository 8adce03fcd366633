-- uses: rated_companies
SELECT _id AS societyId, name FROM rated_companies
