-- uses: company_years, crm_current_accounts
WITH movements AS (
    SELECT a.account, a.company_status, coalesce(p.total_amount, 0) AS earlier, coalesce(c.total_amount, 0) AS later,
           CASE WHEN earlier = 0 THEN 'won' WHEN later = 0 THEN 'lost'
                WHEN later > earlier THEN 'grown' ELSE 'shrunk' END AS movement
    FROM crm_current_accounts a
    LEFT JOIN company_years p ON p.companyId = a.societyId AND p."range" = '2023-2024'
    LEFT JOIN company_years c ON c.companyId = a.societyId AND c."range" = '2024-2025'
)
SELECT account, company_status, count(*) AS company_count,
       sum(earlier)::DECIMAL(28, 2) AS prior_amount, sum(later)::DECIMAL(28, 2) AS current_amount,
       coalesce(sum(later - earlier) FILTER (movement = 'won'), 0)::DECIMAL(28, 2) AS won_amount,
       coalesce(sum(later - earlier) FILTER (movement = 'lost'), 0)::DECIMAL(28, 2) AS lost_amount,
       coalesce(sum(later - earlier) FILTER (movement = 'grown'), 0)::DECIMAL(28, 2) AS grown_amount,
       coalesce(sum(later - earlier) FILTER (movement = 'shrunk'), 0)::DECIMAL(28, 2) AS shrunk_amount
FROM movements
GROUP BY ALL
