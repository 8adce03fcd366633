-- uses: supplied_records
SELECT line_id, accepted, cell['raison'] AS raison,
       TRY_CAST(regexp_extract(cell['year_month'], '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS year_month,
       TRY_CAST(regexp_extract(cell['month'], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS month,
       TRY_CAST(regexp_extract(cell['year'], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS year,
       cell['billingId'] AS billingId, cell['range'] AS "range", cell['societyName'] AS societyName,
       cell['companyId'] AS companyId,
       TRY_CAST(regexp_extract(cell['totalAmount'], '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                AS DECIMAL(18, 2)) AS totalAmount,
       TRY_CAST(regexp_extract(cell['count'], '^ *([+-]?\d+) *$', 1) AS BIGINT) AS "count",
       cell['month_labels'] AS month_labels
FROM supplied_records
WHERE report = 'history'
