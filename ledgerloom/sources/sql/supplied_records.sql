-- `cell` maps header names to values, with missing values as null. It is null for a rejected record.
WITH dialects AS (
    SELECT *, CASE report WHEN 'history' THEN '("(?:[^"]|"")*"|[^";]*);' ELSE '("(?:[^"]|"")*"|[^",]*),' END AS pattern
    FROM csv_records
), split AS (
    SELECT line_id, report,
           regexp_extract_all(header_line || right(pattern, 1), pattern, 1) AS names,
           regexp_extract_all(record_line || right(pattern, 1), pattern, 1) AS cells,
           coalesce(regexp_full_match(record_line || right(pattern, 1), '(?:' || pattern || ')+')
                    AND len(names) = len(cells), false) AS accepted
    FROM dialects
), unquoted AS (
    SELECT line_id, place, trim(name, '"') AS name,
           CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS content
    FROM (SELECT line_id, generate_subscripts(names, 1) AS place, unnest(names) AS name, unnest(cells) AS raw
          FROM split WHERE accepted)
    QUALIFY row_number() OVER (PARTITION BY line_id, trim(name, '"') ORDER BY place) = 1
), named AS (
    SELECT line_id,
           map_from_entries(list((name, CASE WHEN content NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
               'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN content END))) AS cell
    FROM unquoted GROUP BY line_id
)
SELECT line_id, report, accepted, cell FROM split LEFT JOIN named USING (line_id)
