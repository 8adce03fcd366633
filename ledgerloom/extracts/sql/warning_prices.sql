-- uses: supplied_records
SELECT line_id, cell['sub_price'] AS typed, TRY_CAST(cell['sub_price'] AS DECIMAL(18, 2)) AS sub_price
FROM supplied_records
WHERE report = 'warning' AND accepted
