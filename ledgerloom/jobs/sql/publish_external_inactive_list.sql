-- uses: supplied_records
SELECT line_id, coalesce(cell['_id'], '') AS _id, coalesce(cell['name'], '') AS name,
       coalesce(cell['raison'], '') AS raison, coalesce(cell['address'], '') AS address,
       coalesce(cell['status'], '') AS status
FROM supplied_records
WHERE report = 'entities_unactive' AND accepted
