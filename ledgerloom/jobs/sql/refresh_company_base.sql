-- uses: company_base, society_feed
WITH winners AS (
    SELECT * FROM society_feed WHERE verdict = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY societyId ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT * FROM company_base ANTI JOIN winners USING (societyId)
UNION ALL
SELECT societyId, id, societyName, status, sub_price, fceCode, createdAt, salesName, fullVoucher, pack_name, pack_price,
       bluebizz, ssoConnect
FROM winners WHERE status = 0
