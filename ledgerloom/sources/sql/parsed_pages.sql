WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc FROM crm_pages
)
SELECT page_id, fetched_at, body,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN json_type(doc, '$.data') = 'ARRAY' THEN 'ok' ELSE 'no_data' END
           AS verdict,
       json_extract(doc, '$.data[*]') AS elements,
       [element FOR element IN elements IF json_type(element) = 'OBJECT'] AS listed
FROM documents
