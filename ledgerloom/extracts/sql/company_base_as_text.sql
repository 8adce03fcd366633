-- uses: company_base
SELECT * REPLACE (status::VARCHAR AS status, sub_price::VARCHAR AS sub_price, pack_price::VARCHAR AS pack_price,
                  strftime(timezone('UTC', createdAt), '%Y-%m-%d %H:%M:%S.%g') AS createdAt,
                  CASE fullVoucher WHEN true THEN 'True' WHEN false THEN 'False' END AS fullVoucher,
                  CASE ssoConnect WHEN true THEN 'True' WHEN false THEN 'False' END AS ssoConnect)
FROM company_base
