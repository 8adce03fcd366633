-- uses: publish_reports, publish_entity_lists
SELECT name, if(name = 'warning', 'absent', 'published') AS status, row_count, column_count, cell_count
FROM (SELECT * FROM publish_reports UNION ALL SELECT * FROM publish_entity_lists)
WHERE name <> 'entities_unactive'
UNION ALL
SELECT 'entities_unactive', 'absent', NULL, NULL, NULL
