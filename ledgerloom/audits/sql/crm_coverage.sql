-- uses: crm_current_accounts
SELECT coalesce(s._id, a.societyId) AS societyId, s.status, a.company_status,
       CASE WHEN s._id IS NULL THEN 'no_company'
            WHEN a.societyId IS NULL THEN 'no_account'
            WHEN s.status = 0 AND a.company_status = 'INACTIF' THEN 'live_but_inactive'
            WHEN s.status IS DISTINCT FROM 0 AND a.company_status = 'ACTIF' THEN 'closed_but_active'
            ELSE 'ok' END AS finding
FROM societies s FULL JOIN crm_current_accounts a ON a.societyId = s._id
