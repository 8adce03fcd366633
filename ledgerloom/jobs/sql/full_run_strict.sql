-- uses: billable_rows
WITH malformed AS (
    SELECT * FROM billings WHERE NOT regexp_full_match(companyId, '[0-9a-fA-F]{24}')
), failure AS (
    SELECT step_no, count(*) AS bad_rows, min(_id) AS example
    FROM (SELECT 1 AS step_no, _id FROM malformed
          WHERE id IN (SELECT billingId FROM billable_rows WHERE year_month >= DATE '2024-10-01')
          UNION ALL
          SELECT 8, _id FROM malformed WHERE status = 'unactive')
    GROUP BY step_no ORDER BY step_no LIMIT 1
), steps (step_no, step) AS (
    VALUES (1, 'monthly_consumption'), (2, 'conformed_consumption'), (3, 'consumption_ledger'), (4, 'company_base'),
           (5, 'crm_portfolio'), (6, 'tariff_report'), (7, 'billing_entities'), (8, 'publish_entity_lists'),
           (9, 'account_overview'), (10, 'publish_reports')
)
SELECT step_no, step,
       CASE WHEN bad_rows IS NOT NULL THEN 'failed'
            WHEN step_no > (SELECT f.step_no FROM failure f) THEN 'skipped' ELSE 'success' END AS status,
       bad_rows,
       bad_rows || ' billing entities have a malformed company id, such as the one with _id ' || example AS message
FROM steps LEFT JOIN failure USING (step_no)
