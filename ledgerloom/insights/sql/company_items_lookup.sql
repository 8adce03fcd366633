SELECT s._id AS societyId, s.id, count(i.item_id) AS item_count,
       coalesce(string_agg(i.item_id::VARCHAR, ',' ORDER BY i.item_id), '') AS item_ids
FROM societies s LEFT JOIN company_items i ON i.society._id = s.id
WHERE s.status = 0
GROUP BY ALL
