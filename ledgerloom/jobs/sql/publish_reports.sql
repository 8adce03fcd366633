-- uses: account_overview, tariff_report, publish_warning_report, billing_entities, publish_external_inactive_list
SELECT *, (row_count + 1) * column_count AS cell_count
FROM (SELECT 'conso_updated' AS name, count(*) AS row_count, 30 AS column_count FROM account_overview
      UNION ALL SELECT 'tarif_nego', count(*), 23 FROM tariff_report
      UNION ALL SELECT 'warning', count(*), 7 FROM publish_warning_report
      UNION ALL SELECT 'entities', count(*), 9 FROM billing_entities
      UNION ALL SELECT 'entities_unactive', count(*), 5 FROM publish_external_inactive_list)
