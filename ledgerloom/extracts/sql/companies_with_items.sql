SELECT s._id AS societyId, '[' || coalesce(string_agg(i.item_id::VARCHAR, ',' ORDER BY i.item_id), '') || ']' AS items
FROM societies s LEFT JOIN company_items i ON i.society._id = s.id
GROUP BY ALL
