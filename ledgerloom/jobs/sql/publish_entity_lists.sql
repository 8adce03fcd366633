-- uses: inactive_entities, billing_entities
SELECT *, (row_count + 1) * column_count AS cell_count
FROM (SELECT 'Entities_Unactive' AS name, count(*) AS row_count, 5 AS column_count FROM inactive_entities
      UNION ALL SELECT 'Entities_Active', count(*), 9 FROM billing_entities)
