-- uses: company_years, crm_current_accounts
WITH accounts AS (
    SELECT replace(s.name, '+Simple', 'Plus Simple') AS societyName, s._id AS societyId, a.account, s.sub_price,
           coalesce(sum(y.total_amount) FILTER (y."range" = '2022-2023'), 0)::DECIMAL(28, 2) AS "2022-2023",
           coalesce(sum(y.total_amount) FILTER (y."range" = '2023-2024'), 0)::DECIMAL(28, 2) AS "2023-2024",
           coalesce(sum(y.total_amount) FILTER (y."range" = '2024-2025'), 0)::DECIMAL(28, 2) AS "2024-2025",
           a.company_status, a.fin_contrat
    FROM societies s
    LEFT JOIN crm_current_accounts a ON a.societyId = s._id
    LEFT JOIN company_years y ON y.companyId = s._id
    WHERE s.status = 0
    GROUP BY ALL
)
SELECT *, concat_ws(', ',
    CASE WHEN "2023-2024" > 0 AND "2024-2025" <= 0 THEN 'spend_stopped' END,
    CASE WHEN "2024-2025" > 0 AND "2024-2025" <= 0.5 * "2023-2024" THEN 'spend_dropped' END,
    CASE WHEN sub_price > 0 AND "2024-2025" <= 0 AND company_status = 'ACTIF' THEN 'unused_subscription' END,
    CASE WHEN company_status = 'ACTIF' AND fin_contrat < DATE '2026-01-01' THEN 'contract_ended' END,
    CASE WHEN account IS NULL AND "2024-2025" > 0 THEN 'no_account_manager' END) AS warnings
FROM accounts
WHERE warnings <> ''
