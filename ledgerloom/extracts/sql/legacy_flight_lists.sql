-- uses: supplied_records
SELECT line_id, cell['flights'] AS dumped,
       replace(regexp_replace(cell['flights'], '^\[|\]$', '', 'g'), '''', '') AS flat
FROM supplied_records
WHERE report = 'rates' AND accepted
