-- uses: consumption_ledger, crm_current_accounts
WITH members AS (
    SELECT societyId, date_trunc('month', company_golive)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM crm_current_accounts WHERE company_golive IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, year_month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT societyId) AS billed_companies, coalesce(sum(totalAmount), 0)::DECIMAL(28, 2) AS total_amount,
       count(DISTINCT societyId) / cohort_size AS retention
FROM members JOIN consumption_ledger ON companyId = societyId AND year_month >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
