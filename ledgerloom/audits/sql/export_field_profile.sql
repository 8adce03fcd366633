WITH taken AS (
    SELECT source, line, count(*) OVER (PARTITION BY source) AS lines
    FROM (SELECT 'bill_export' AS source, line FROM bill_export
          UNION ALL SELECT 'society_export', line FROM society_export)
    WHERE json_valid(line) AND regexp_matches(line, '^\s*\{')
), fields AS (
    SELECT source, lines, line, unnest(list_distinct(json_keys(line))) AS field FROM taken
)
SELECT source, field,
       CASE json_type(line, '/' || replace(replace(field, '~', '~0'), '/', '~1'))
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind,
       count(*) AS line_count, count(*) / any_value(lines) AS share
FROM fields
GROUP BY ALL
