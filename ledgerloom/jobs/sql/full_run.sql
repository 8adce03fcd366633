-- uses: monthly_consumption, publish_entity_lists, publish_reports
SELECT step_no, step, 'success' AS status, row_count::BIGINT AS row_count, total_amount::DECIMAL(28, 2) AS total_amount
FROM (SELECT 1, 'monthly_consumption', count(*), coalesce(sum(totalAmount), 0) FROM monthly_consumption
      UNION ALL SELECT 2, 'conformed_consumption', count(*), coalesce(sum(totalAmount), 0) FROM conformed_consumption
      UNION ALL SELECT 3, 'consumption_ledger', count(*), coalesce(sum(totalAmount), 0) FROM consumption_ledger
      UNION ALL SELECT 4, 'company_base', count(*), NULL FROM company_base
      UNION ALL SELECT 5, 'crm_portfolio', count(*), NULL FROM crm_portfolio
      UNION ALL SELECT 6, 'tariff_report', count(*), coalesce(sum(totalAmount), 0) FROM tariff_report
      UNION ALL SELECT 7, 'billing_entities', count(*), NULL FROM billing_entities
      UNION ALL SELECT 8, 'publish_entity_lists', sum(row_count), NULL FROM publish_entity_lists
      UNION ALL SELECT 9, 'account_overview', count(*), coalesce(sum(totalAmount), 0) FROM account_overview
      UNION ALL SELECT 10, 'publish_reports', sum(row_count), NULL FROM publish_reports
) AS steps (step_no, step, row_count, total_amount)
