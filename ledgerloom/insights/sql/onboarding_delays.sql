-- uses: crm_current_accounts
SELECT account, stage, count(*) AS company_count, avg(delay) AS mean_days, median(delay)::DOUBLE AS median_days,
       max(delay)::INTEGER AS max_days
FROM (SELECT account, 'to_signature' AS stage, signature - awarde AS delay FROM crm_current_accounts
      UNION ALL
      SELECT account, 'to_golive', company_golive - signature FROM crm_current_accounts)
WHERE delay IS NOT NULL
GROUP BY ALL
