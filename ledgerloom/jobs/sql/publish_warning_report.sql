-- uses: supplied_records
SELECT line_id, coalesce(cell['societyName'], '') AS societyName, coalesce(cell['societyId'], '') AS societyId,
       coalesce(cell['account'], '') AS account,
       TRY_CAST(cell['sub_price'] AS DECIMAL(18, 2)) AS sub_price,
       TRY_CAST(cell['2022-2023'] AS DECIMAL(18, 2)) AS "2022-2023",
       TRY_CAST(cell['2023-2024'] AS DECIMAL(18, 2)) AS "2023-2024",
       TRY_CAST(cell['2024-2025'] AS DECIMAL(18, 2)) AS "2024-2025"
FROM supplied_records
WHERE report = 'warning' AND accepted
