SELECT s._id AS societyId, s.id, i.item_id >> 16 AS page, count(*) AS item_count,
       string_agg(i.item_id::VARCHAR, ',' ORDER BY i.item_id) AS item_ids
FROM societies s JOIN company_items i ON i.society._id = s.id
WHERE s.status = 0
GROUP BY ALL
